"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes (spark, docs, root) and works on all that the stage before it
kept; its result is written as Parquet and read again for the next one. All
stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontaminate, mixing, quality_rules, shard_tree, simhash
from ticklake.session import run_dir

SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every rule of the standard policy."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked."""
    return simhash.keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of ``root``/benchmark.parquet."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, those of smaller sources up to twice, so that large sources weigh less."""
    return mixing.mix(docs).select(docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their shard and their slot in it."""
    placed = docs.withColumn("shard", shard_tree.shard_of(F.col("doc_id"), shard_tree.even_tree(SHARDS)))
    return shard_tree.with_slots(placed, "shard", "doc_id")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", mixture),
    ("sharding", sharding),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``root``/documents.parquet, each written below the shared checkpoint folder."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
