"""Quality rules as a ledger of bits: measure once, then judge by any policy.

``ledger`` measures every text once and stores one failure bit per rule next to
the measurements. A policy names the rules that reject, so policies and
ablations are bitwise operations on the ledger and never touch a text again.
All of it is built from SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# Rule name to the condition under which a text fails it, over the ledger's measurements.
# A rule's bit is its position, so new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "no_letters": "2 * n_lettered < n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version and the rules that reject a text under it."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", (*BASE.rules, "symbols", "repeated_lines", "short_words", "long_words", "no_letters"))


def _let(name: str, value: str, body: str) -> str:
    """``body`` with ``value`` worked out once under ``name``; a plain column would be inlined at every use."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words(width: int) -> str:
    """Words covered by ``width``-word windows that stand at two or more places of ``words``.

    Windows are compared by hash. Sorting (hash, place) pairs brings equal windows
    together; most texts have none and skip that.
    """
    window = ", ".join(f"hashes[i + {k}]" for k in range(width))
    places = """array_sort(transform(filter(ranked, (x, k) ->
        (k > 0 AND ranked[greatest(k - 1, 0)].h = x.h)
        OR (k < size(ranked) - 1 AND ranked[least(k + 1, size(ranked) - 1)].h = x.h)), x -> x.i))"""
    covered = f"""aggregate({places}, struct(0L AS covered, 0L AS reach),
        (a, i) -> struct(a.covered + i + {width} - greatest(a.reach, CAST(i AS BIGINT)) AS covered,
                         CAST(i + {width} AS BIGINT) AS reach), a -> a.covered)"""
    compared = _let("ranked", "array_sort(transform(windows, (h, i) -> struct(h AS h, i AS i)))", covered)
    some = f"CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0L ELSE {compared} END"
    windows = _let("windows", f"transform(sequence(0, size(hashes) - {width}), i -> xxhash64({window}))", some)
    return f"CASE WHEN size(words) <= {width} THEN 0L ELSE " + _let(
        "hashes", "transform(words, w -> xxhash64(w))", windows) + " END"


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The table with one struct ``measured`` per row; a null text counts as empty."""
    text = f"coalesce(`{text_col}`, '')"
    of_words = _let("words", f"regexp_extract_all({text}, r'{WORD}', 0)", f"""struct(
        CAST(size(words) AS BIGINT) AS n_words, CAST(length(array_join(words, '')) AS BIGINT) AS word_chars,
        CAST(size(filter(words, w -> w RLIKE r'\\p{{L}}')) AS BIGINT) AS n_lettered,
        {_repeated_words(REPEAT_WINDOW)} AS n_repeat_words)""")
    of_lines = _let("lines", f"transform(filter(split({text}, '\n'), l -> l RLIKE r'{WORD}'), l -> xxhash64(l))",
                    """struct(CAST(size(lines) AS BIGINT) AS n_lines,
                              CAST(size(lines) - size(array_distinct(lines)) AS BIGINT) AS n_dup_lines)""")
    found = docs.withColumn("_words", F.expr(of_words)).withColumn("_lines", F.expr(of_lines))
    return found.withColumn("measured", F.struct(
        "_words.*", "_lines.*",
        F.expr(f"CAST(regexp_count({text}, r'{SYMBOLS}') AS BIGINT)").alias("n_symbols"),
    )).drop("_words", "_lines")


def _failures() -> Column:
    bits = [f"IF({rule}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values())]
    return F.expr(" | ".join(bits))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, measurements, failures): every rule evaluated once, one bit per failed rule.

    One row per input row, null and repeated ids included; a null or blank text
    has no words and fails ``few_words``. Other columns are ignored.
    """
    rows = measured(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
    return rows.select(F.col("_id").alias(id_col), "measured.*").withColumn("failures", _failures())


def rejected(policy: Policy) -> Column:
    """Whether a ledger row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: texts that fail it, and texts that only this rule rejects.

    Counts by failure pattern first, so whatever the corpus size only a few rows are expanded.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("pattern")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).alias("bit"))
                                for r in policy.rules]))
    return (patterns.select("pattern", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.expr("IF(pattern & r.bit <> 0, count, 0L)")).alias("failed"),
        F.sum(F.expr("IF(pattern = r.bit, count, 0L)")).alias("rejected_alone"))
        .withColumn("policy", F.lit(policy.version)))


def keep_good(docs: DataFrame, text_col: str = "text", policy: Policy = STANDARD) -> DataFrame:
    """``docs`` without the rows that fail the policy, columns unchanged."""
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                      F.col(f"`{text_col}`").alias("_text"))
    judged = measured(own, "_text").select("_row", "measured.*").withColumn("failures", _failures())
    return judged.where(~rejected(policy)).select("_row.*")
