"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of all its word shingles. Two documents are linked when their
fingerprints differ in few bits. To find such pairs without comparing all of
them, fingerprints are cut into segments so that any linked pair differs in at
most one bit of some segment: a table holds every fingerprint under each
segment's value, and each fingerprint looks up the small Hamming ball around
its own values. Complete distances are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.llm.storage import stored
from sensorlake.llm.words import word_blocks

HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 when it has no word."""
    ones, total, carried = np.zeros(64, np.int64), 0, []
    for words in word_blocks(text):
        words = carried + [w.lower() for w in words]
        shingles = [b" ".join(words[i:i + shingle_words]) for i in range(len(words) - shingle_words + 1)]
        ones += _bit_counts(shingles)
        total += len(shingles)
        carried = words[max(0, len(words) - shingle_words + 1):]
    if not total and carried:
        ones, total = _bit_counts([b" ".join(carried)]), 1
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def _bit_counts(shingles: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), "<u8", len(shingles))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column of fingerprints of a text column."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def _in_segment(segment: int, values: Column) -> Column:
    return F.transform(values, lambda v: F.struct(F.lit(segment).alias("segment"), v.alias("value")))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct values in column ``print`` that differ in 1 to ``max_bits`` bits.

    With ``max_bits // 2 + 1`` segments a linked pair has a segment with at
    most one differing bit. Of two values one bit apart, the one with the bit
    unset looks up the other, which halves the lookups. A pair can occur more
    than once.
    """
    segments = max_bits // 2 + 1
    cuts = [64 * i // segments for i in range(segments + 1)]
    prints = prints.select("print").distinct()
    tables, lookups = [], []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:])):
        mask = (1 << (high - low)) - 1
        value = F.shiftrightunsigned("print", low)
        value = value.bitwiseAND(F.lit(mask)) if mask < 1 << 63 else value
        ball = F.transform(
            F.sequence(F.lit(0), F.lit(high - low - 1)),
            lambda bit: value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)),
        )
        tables.append(F.struct(F.lit(i).alias("segment"), value.alias("value")))
        lookups.append(_in_segment(i, F.array_distinct(F.concat(F.array(value), ball))))
    table = prints.select(F.col("print").alias("b"), F.inline(F.array(*tables)))
    probes = prints.select(F.col("print").alias("a"), F.inline(F.concat(*lookups)))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    return probes.join(table, ["segment", "value"]).where(near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document
    itself included. Null and empty texts have fingerprint zero and link like
    any other; repeated rows come back repeated; a null id never names a
    component unless no linked document has an id. Equal fingerprints are
    aggregated first, so a group of exact copies costs one row in the search.
    """
    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("print")))
    roots = connected_components(close_pairs(prints, max_bits)).withColumnRenamed("node", "print")
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    text = F.lpad(F.lower(F.hex("print")), 16, "0")
    return prints.join(named, "print").select(F.col("id").alias(id_col), text.alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Columns are unchanged. Of rows that repeat an id one stays; rows without
    an id cannot be told apart and pass through.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(first, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
