"""Quality rules as a ledger of failure bits, and policies applied to it afterwards.

Every rule is evaluated once per document; the ledger keeps the measurements
and one bit per failed rule. A policy is a set of rules, so a new version or an
ablation needs no second pass over the texts, only bit masks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"

# A document fails a rule where its condition on the measurements holds. Bits follow this order.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "5 * n_symbols > n_words",
    "many_exclamations": "5 * n_exclamations > n_words",
    "long_words": "word_chars > 25 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
}
BASE_RULES = ("few_words", "repeated_windows")
POLICIES = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "many_symbols", "many_exclamations", "long_words", "repeated_lines"),
}


def mask(rules: tuple[str, ...]) -> int:
    """Bit mask of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _window_keys(words: Column, count: Column) -> Column:
    """A sorted number per three-word window: the high bits of its hash, then the window's position."""
    low = _position_bits(count)

    def key(i: Column) -> Column:
        return F.xxhash64(*[words[i + k] for k in range(3)]).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))

    windows = F.transform(F.sequence(F.lit(0), (count - 3).cast("int")), key)
    return F.when(count >= 3, F.sort_array(windows)).otherwise(F.array().cast("array<bigint>"))


def _position_bits(count: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)).cast("int")) - 1


def _repeated_windows(keys: Column, words: Column, count: Column) -> Column:
    """Positions of the windows that occur at least twice: neighbours of equal hash and equal words."""
    low = _position_bits(count)

    def equals_previous(i: Column) -> Column:
        a, b = F.get(keys, i - 1), F.get(keys, i)
        p, q = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        equal = [words[p + k] == words[q + k] for k in range(3)]
        return F.coalesce(reduce(Column.__and__, equal, a.bitwiseOR(low) == b.bitwiseOR(low)), F.lit(False))

    repeated = F.filter(keys, lambda key, i: equals_previous(i) | equals_previous(i + 1))
    return F.transform(repeated, lambda key: key.bitwiseAND(low))


def _moved(positions: str, by: int) -> Column:
    return F.transform(positions, lambda i: i + by)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Columns ``doc`` (the whole row) and the measurements of its text.

    Words are separated by ASCII white space and lines by a line feed; a line
    counts if it has a word. Null texts measure like empty ones.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.select("*", F.filter(F.split("text", SPACE), lambda w: w != "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda x: F.regexp_like(x, F.lit(WORD))).alias("lines"))
    rows = rows.select("*", F.size("words").cast("long").alias("n_words"), F.array_join("words", "").alias("joined"))
    rows = rows.withColumn("keys", _window_keys(F.col("words"), F.col("n_words")))
    rows = rows.withColumn("repeated", _repeated_windows(F.col("keys"), F.col("words"), F.col("n_words")))
    covered = F.array_distinct(F.concat("repeated", _moved("repeated", 1), _moved("repeated", 2)))
    return rows.select(
        "doc", "n_words", F.length("joined").cast("long").alias("word_chars"),
        F.regexp_count("joined", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"),
        F.regexp_count("joined", F.lit("!")).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
    )


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, the measurements and ``failures``, one bit per failed rule, for every row of ``docs``."""
    bits = [F.when(F.expr(fails), F.lit(1 << i).cast("long")).otherwise(0) for i, fails in enumerate(RULES.values())]
    rows = measured(docs.select(id_col, text_col), text_col).withColumn("failures", reduce(Column.bitwiseOR, bits))
    return rows.select(F.col("doc")[id_col].alias(id_col), *[c for c in rows.columns if c != "doc"])


def fails(rules: tuple[str, ...]) -> Column:
    """True where a ledger row fails any of the rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(rules))) != 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so the texts are not read again
    and at most two to the number of rules rows are compared with the rules.
    """
    chosen = mask(POLICIES[policy])
    counts = entries.groupBy(F.col("failures").bitwiseAND(F.lit(chosen)).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit")) for r in POLICIES[policy]])
    rows = counts.select("bits", "count", F.inline(rules))
    return rows.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only_this"))
