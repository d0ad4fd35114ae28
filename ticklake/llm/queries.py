"""Named jobs over a folder of corpus tables, one function (spark, root) each.

``root`` holds ``documents.parquet`` (doc_id, text, lang, source), ``pages.parquet``
(page_id, url, html) and ``benchmark.parquet`` (item_id, text). Every job reads
whole tables and returns one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from . import (collocations, decontaminate, importance, line_templates, mixing, packing, quality_rules, secret_scan,
               shard_tree, simhash, substring_dedup, suffix_dedup, warc)

SHARDS = 16


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once byte strings of 100 or more that stand earlier are removed."""
    out = suffix_dedup.remove_repeated_bytes(_table(spark, root, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages of 13 or more words of earlier documents are removed."""
    out = substring_dedup.remove_repeated_passages(_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    out = simhash.near_duplicate_groups(_table(spark, root, "documents"))
    return out.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the alignment score and the passage."""
    return decontaminate.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, and the shard it would have with one shard more.

    Places follow from the document id and the number of shards alone.
    """
    out = shard_tree.place(_table(spark, root, "documents"), shard_tree.even_tree(SHARDS),
                           shard_tree.even_tree(SHARDS + 1))
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Which documents a temperature mixture of all sources uses, in which pass, and how far into the mixture."""
    return mixing.mix(_table(spark, root, "documents")).select("doc_id", "source", "epoch", "progress")


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, its failed rules as bits, and the verdict of the standard policy."""
    out = quality_rules.ledger(_table(spark, root, "documents"))
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                      quality_rules.rejected(quality_rules.BASE).alias("base_failed"),
                      (~quality_rules.rejected(quality_rules.STANDARD)).alias("kept"), "failures")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and by the character models."""
    out = secret_scan.find_secrets(_table(spark, root, "documents"))

    def joined(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in secret_scan.KINDS]
    base = joined("filter(spans, s -> s.kind <> 'random')")
    return out.select("doc_id", *counts, F.expr(f"sha2({base}, 256)").alias("base_sha256"),
                      F.expr(joined("spans")).alias("spans"))


def boilerplate_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document without lines whose template recurs in many others."""
    return line_templates.drop_template_lines(_table(spark, root, "documents")).withColumnRenamed("kept", "text")


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to WARC files below the shared checkpoint folder, and what reads back, without payloads."""
    folder = run_dir(spark, "warc")
    warc.write_warc(_table(spark, root, "pages"), folder)
    return warc.read_warc(spark, folder, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens, whole or in pieces.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    return packing.pack(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much every document reads like the benchmark texts, and the tenth drawn by that weight."""
    out = importance.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return out.select("doc_id", "n_features", "weight", "score", "rank")


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most cohesive phrases of two and three words in each language."""
    return collocations.top_phrases(_table(spark, root, "documents"))
