"""Placement of records in shards by a weighted hash tree of regions, racks and shards.

On each level every child draws a number from a hash of the record's key and
the child's name, scaled by the child's weight, and the smallest draw wins. A
changed weight therefore moves records only into or out of the subtree that
changed, and a new region takes records only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Records of a shard are numbered in this many independent blocks, so no task sorts a whole shard.
SLOT_BLOCKS = 512


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, filling one rack and region after the other.

    A new shard that opens a region takes rows only into itself. One that joins a rack or
    region raises its weight, so some of the rows that move go to the shards already there.
    """
    return [Shard(f"region{k // (per_rack * racks_per_region)}", f"rack{k // per_rack}", k) for k in range(shards)]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with the weight as its rate: the smallest wins in proportion to weight."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, shards: list[Shard], levels: tuple[str, ...] = ("region", "rack", "number")) -> Column:
    level, below = levels[0], levels[1:]
    children: dict[str | int, list[Shard]] = {}
    for shard in shards:
        if shard.weight > 0:
            children.setdefault(getattr(shard, level), []).append(shard)
    if not children:
        raise ValueError("a shard tree needs a shard with a positive weight")
    inner = {name: _descend(key, own, below) if below else F.lit(name) for name, own in children.items()}
    if len(children) == 1:
        return next(iter(inner.values()))
    winner = F.array_min(F.array(*[
        F.struct(_draw(key, f"{level}:{name}", sum(s.weight for s in own)).alias("draw"), F.lit(k).alias("child"))
        for k, (name, own) in enumerate(children.items())]))["child"]
    return F.element_at(F.array(*inner.values()), winner + 1) if not below else _choose(winner, list(inner.values()))


def _choose(index: Column, options: list[Column]) -> Column:
    """Evaluates only the chosen option, so a record descends one path of the tree."""
    chosen = F.when(index == 0, options[0])
    for k, option in enumerate(options[1:-1], 1):
        chosen = chosen.when(index == k, option)
    return chosen.otherwise(options[-1])


def shard_of(key: Column, shards: list[Shard]) -> Column:
    """The shard number of a key. Depends on the key and the tree only; a null key has its place too."""
    return _descend(key, shards).cast("int")


def with_slots(rows: DataFrame, shard_col: str, key_col: str, slot_col: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    Rows are numbered within hash blocks of a shard, then shifted by the sizes of
    the blocks before, a table of at most shards times ``SLOT_BLOCKS`` rows.
    Rows with equal keys are numbered in any order.
    """
    columns = [c for c in rows.columns if c != slot_col]
    rows = rows.select(F.struct(*columns).alias("row"), F.col(shard_col).alias("shard"), F.col(key_col).alias("key"),
                       F.pmod(F.xxhash64(F.lit("slot"), F.col(key_col)), F.lit(SLOT_BLOCKS)).alias("block"))
    sizes = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key"))
    return (rows.withColumn("within", within).join(F.broadcast(offsets), ["shard", "block"])
            .select("row.*", (F.col("before") + F.col("within") - 1).alias(slot_col)))


def place(docs: DataFrame, shards: list[Shard], grown: list[Shard] | None = None, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot, grown_shard) for every row.

    size is the text's UTF-8 length plus one, a null text counting as empty;
    grown_shard is the place under the tree ``grown``, null without one. Rows
    with equal or null ids share a shard and get slots of their own. Other
    columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        shard_of(F.col(id_col), shards).alias("shard"),
        (shard_of(F.col(id_col), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return with_slots(rows, "shard", id_col)
