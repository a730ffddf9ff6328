"""Mixing sources to target weights by temperature, in whole blocks of documents.

A source's weight is its share of the corpus tokens raised to an exponent and
normalised: 1 keeps the corpus as it is, 0 gives every source the same weight.
The exponent is bisected until the mix reaches a target entropy without
repeating any source more often than allowed. Each source then gets a token
budget, spent on passes over its blocks in a new random order each pass.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
_WAYS = 32


@dataclass(frozen=True)
class Mix:
    """The exponent of the shares, the sum that normalises them, and the token budget of the whole mix."""

    exponent: float
    total: float
    budget: float


def _evaluate(shares: DataFrame, exponents: list[float]) -> list[dict[str, float]]:
    """Normaliser, entropy and smallest and largest share for each exponent, in one aggregation."""
    p = F.col("share")
    row = shares.agg(
        F.min(p).alias("low"), F.max(p).alias("high"),
        F.array(*[F.sum(F.pow(p, F.lit(e))) for e in exponents]).alias("z"),
        F.array(*[F.sum(F.pow(p, F.lit(e)) * F.log(p)) for e in exponents]).alias("plogp"),
    ).first()
    return [{"exponent": e, "z": z, "entropy": math.log(z) - e * s / z, "low": row["low"], "high": row["high"]}
            for e, z, s in zip(exponents, row["z"], row["plogp"])]


def choose_exponent(sources: DataFrame, target_entropy: float, max_repeats: float,
                    budget_tokens: float | None = None) -> Mix | None:
    """The mix for ``sources`` (columns ``key`` and ``tokens``); None when there are no tokens.

    ``target_entropy`` is a share of the largest possible entropy, the
    logarithm of the number of sources. The largest exponent that reaches it
    is taken, or the smallest one that keeps to ``max_repeats`` if that is
    larger. Without ``budget_tokens`` the budget is the smallest that uses
    every source in full at least once. Each step of the bisection tries 32
    exponents in one aggregation over the sources, which stay distributed.
    """
    corpus = sources.agg(F.sum("tokens"), F.count(F.when(F.col("tokens") > 0, 1))).first()
    if not corpus[0]:
        return None
    tokens, target = float(corpus[0]), target_entropy * math.log(corpus[1])
    shares = sources.where("tokens > 0").select((F.col("tokens") / tokens).alias("share"))

    def budget(m: dict[str, float]) -> float:
        return budget_tokens or tokens * m["z"] * m["high"] ** (1 - m["exponent"])

    def repeats(m: dict[str, float]) -> float:
        return budget(m) / tokens * m["low"] ** (m["exponent"] - 1) / m["z"]

    def needs_larger(m: dict[str, float]) -> bool:
        return repeats(m) > max_repeats * (1 + 1e-9) or m["entropy"] > target + 1e-12

    low, high = 0.0, 1.0
    for _ in range(6):
        steps = _evaluate(shares, [low + (high - low) * i / _WAYS for i in range(_WAYS + 1)])
        first = next((i for i, m in enumerate(steps) if not needs_larger(m)), _WAYS)
        low, high = steps[max(first - 1, 0)]["exponent"], steps[first]["exponent"]
        if first == 0:
            break
    found = _evaluate(shares, [high])[0]
    return Mix(high, found["z"], budget(found))


def source_key(source: Column) -> Column:
    """Text key of a source; a missing source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                target_entropy: float = 0.95, max_repeats: float = 4.0, budget_tokens: float | None = None,
                blocks: int = 1024, seed: int = 7) -> DataFrame:
    """One row ``(id, source, n_tokens, epoch, mix_position)`` for each use of a document in the mix.

    Tokens are words separated by white space. ``mix_position`` is the share
    of the source's budget spent before the document's block, so rows sorted
    by it hold the target weights at every point of the training run. Within
    a source, blocks are used whole and in a random order per epoch; only the
    block in which the budget ends is cut, after the document that reaches it.
    Null and empty texts have no tokens and travel with their block; a block
    without tokens is used in epoch 0 whatever is left of the budget. A corpus
    without any token is returned once, in epoch 0.

    A source of any size is spread over ``blocks`` blocks by the hash of the
    id; running sums cover the blocks of one source or the rows of one cut
    block, never the rows of a source.
    """
    rows = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), source_key(F.col(source_col)).alias("key"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)).alias("block"),
    ))
    by_block = stored(rows.groupBy("key", "block").agg(F.sum("n_tokens").alias("block_tokens")))
    sources = by_block.groupBy("key").agg(F.sum("block_tokens").alias("tokens"))
    mix = choose_exponent(sources, target_entropy, max_repeats, budget_tokens)
    if mix is None:
        return rows.select(F.col("id").alias(id_col), "source", "n_tokens", F.lit(0).alias("epoch"),
                           F.lit(0.0).alias("mix_position"))
    corpus = sources.agg(F.sum("tokens")).first()[0]
    weight = F.pow(F.col("tokens") / F.lit(float(corpus)), F.lit(mix.exponent)) / mix.total
    budgets = sources.withColumn("budget", F.when(F.col("tokens") > 0, F.round(weight * mix.budget)).otherwise(1.0))
    passes = F.greatest(F.ceil(F.col("budget") / F.greatest("tokens", F.lit(1))), F.lit(1))
    uses = (
        by_block.join(budgets, "key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))))
        .withColumn("before", F.col("epoch") * F.col("tokens") + F.coalesce(
            F.sum("block_tokens").over(
                Window.partitionBy("key", "epoch")
                .orderBy(F.xxhash64(F.lit(seed), "epoch", "key", "block"), "block")
                .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("left", F.col("budget") - F.col("before"))
        .where("left > 0 or (epoch = 0 and block_tokens = 0)")
        .select("key", "block", "epoch", "left", F.expr("block_tokens > 0 and left < block_tokens").alias("cut"),
                F.when(F.col("left") > 0, F.col("before") / F.col("budget")).otherwise(1.0).alias("mix_position"))
    )
    whole = rows.join(uses.where("not cut"), ["key", "block"])
    order = Window.partitionBy("key", "block").orderBy(F.xxhash64(F.lit(seed), "epoch", "id"), "id")
    spent = F.coalesce(F.sum("n_tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ended = rows.join(uses.where("cut"), ["key", "block"]).withColumn("spent", spent).where("spent < left")
    return whole.unionByName(ended.drop("spent")).select(
        F.col("id").alias(id_col), "source", "n_tokens", "epoch", "mix_position")
