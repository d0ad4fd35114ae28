"""Temperature mixing of sources, realised as an order over blocks of documents.

Source weights are token shares raised to an exponent between 0 (all sources
alike) and 1 (as they come). The exponent is found by section search so that the
mixture has a wanted entropy, or repeats no source more often than allowed.
Each source is cut into blocks; every pass over it is a new permutation of its
blocks, and the last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir, settled

MAX_REPEATS = 2.0

# Blocks per source: budgets are met to about half a block, and a source's schedule stays this small.
BLOCKS = 1024

_SECTIONS = 32
_ROUNDS = 5


def _tokens(text_col: str):
    return F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(1)).cast("long")


def _measure(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float, float]]:
    """(exponent, entropy of the weights, passes over the least favoured source) for each exponent.

    Passes are counted for the smallest total at which every source is used whole.
    """
    power = F.explode(F.array(*map(F.lit, exponents))).alias("a")
    weight = F.pow("share", "a")
    rows = shares.select("share", power).groupBy("a").agg(
        F.sum(weight).alias("total"), F.sum(weight * F.log("share")).alias("logs"),
        F.max("share").alias("most"), F.min("share").alias("least")).collect()
    return sorted((r.a, math.log(r.total) - r.a * r.logs / r.total, (r.most / r.least) ** (1 - r.a)) for r in rows)


def exponent_for(shares: DataFrame, entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The smallest exponent that meets the limit on repeats, or the one with the wanted entropy (in nats).

    Both fall as the exponent grows, so each round keeps one of 32 sections,
    which is five bisections at once. A target out of reach gives 0 or 1.
    """
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        grid = [low + (high - low) * k / _SECTIONS for k in range(_SECTIONS + 1)]
        found = _measure(shares, grid)
        above = [a for a, h, repeats in found if (h > entropy if entropy is not None else repeats > max_repeats)]
        if not found or not above:
            return low
        low, high = above[-1], min((a for a in grid if a > above[-1]), default=1.0)
    return high


def mixture(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
            entropy: float | None = None, max_repeats: float = MAX_REPEATS,
            budget_tokens: int | None = None) -> DataFrame:
    """(source, block, epoch, progress): which blocks of each source are used, in which pass and order.

    Without ``budget_tokens`` the total is the smallest at which every document is
    used at least once; with it, sources are cut or repeated to fit the total.
    ``progress`` runs from 0 to 1 over each source's budget, so documents sorted
    by it show the weights of the mixture in every stretch.
    """
    checkpoint_dir(docs.sparkSession)
    blocks = docs.select(F.col(source_col).alias("source"), _block(id_col).alias("block"),
                         _tokens(text_col).alias("tokens")).groupBy("source", "block").agg(
        F.sum("tokens").alias("tokens")).checkpoint()
    total = Window.partitionBy(F.lit(0))
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("all"))
    shares = sources.withColumn("share", F.col("all") / F.sum("all").over(total)).checkpoint()
    exponent = exponent_for(shares, entropy, max_repeats)
    if budget_tokens is None:
        quota = F.col("all") * F.pow(F.max("share").over(total) / F.col("share"), F.lit(1 - exponent))
    else:
        weight = F.pow("share", F.lit(exponent))
        quota = F.lit(float(budget_tokens)) * weight / F.sum(weight).over(total)
    quotas = shares.withColumn("quota", quota).select(F.col("source").alias("_source"), "all", "quota")
    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("quota") / F.col("all")) - 1, F.lit(0)).cast("int")))
    order = Window.partitionBy("source").orderBy("epoch", F.xxhash64("source", "epoch", "block"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    schedule = (blocks.join(quotas, F.col("source").eqNullSafe(F.col("_source")))
                .select("source", "block", "tokens", "quota", passes.alias("epoch"))
                .withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0))))
    return (schedule.where(F.col("before") + F.col("tokens") / 2 <= F.col("quota"))
            .select("source", "block", "epoch", (F.col("before") / F.col("quota")).alias("progress")))


def _block(id_col: str):
    return F.pmod(F.xxhash64(F.lit("block"), F.col(id_col)), F.lit(BLOCKS))


def mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
        entropy: float | None = None, max_repeats: float = MAX_REPEATS,
        budget_tokens: int | None = None) -> DataFrame:
    """``docs`` with a row for each use in the mixture, and the columns epoch and progress.

    See ``mixture`` for the options. A null source is a source of its own; a null
    or blank text counts as one token; rows with equal or null ids share a block.
    Columns of ``docs`` named epoch or progress are replaced.
    """
    # Written first: Spark then knows how small the schedule is, and need not shuffle the documents to it.
    plan = settled(mixture(docs, source_col, id_col, text_col, entropy, max_repeats, budget_tokens), "mixture")
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("epoch", "progress")]).alias("row"),
                       F.col(source_col).alias("own_source"), _block(id_col).alias("own_block"))
    used = rows.join(plan, F.col("own_source").eqNullSafe(F.col("source")) & (F.col("own_block") == F.col("block")))
    return used.select("row.*", "epoch", "progress")
