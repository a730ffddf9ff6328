"""Documents ranked for each of many queries by weighted term matches.

Texts are read once: a pass over them keeps, per document, its length and how
often it has each term of the queries. From these counts every task builds an
impact grid per block of documents (:mod:`sensorlake.llm.impact_grid`) and
searches it for all queries. Only the best documents of each task are ranked
against each other.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from sensorlake.llm.impact_grid import ImpactGrid, Top
from sensorlake.llm.storage import stored
from sensorlake.llm.words import word_blocks

# Letters, digits and bytes beyond ASCII make up terms; A to Z become lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
# Queries searched in one pass over the corpus, by the length of their texts.
QUERY_CHARS = 4_000_000
BLOCK_DOCS, BLOCK_COUNTS = 1 << 15, 3_000_000
BATCH_WORDS = 4_000_000
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> Iterator[bytes]:
    """Terms of a text in order."""
    for block in word_blocks(text, table=TERM_BYTES):
        yield from block


def _numbered_terms(queries: list[Counter]) -> dict[bytes, int]:
    """A number for each term, such that terms of the same queries lie close together.

    Queries and terms take turns in moving to the middle of each other, which
    sorts mixed languages and topics apart.
    """
    names = sorted(set().union(*queries))
    place = {t: i for i, t in enumerate(names)}
    query = np.repeat(np.arange(len(queries)), [len(q) for q in queries])
    term = np.array([place[t] for q in queries for t in sorted(q)], np.int64)
    at = np.random.default_rng(1).random(len(names))
    for _ in range(30):
        middle = np.bincount(query, at[term], len(queries)) / np.maximum(np.bincount(query, minlength=len(queries)), 1)
        at = np.bincount(term, middle[query], len(names)) / np.bincount(term, minlength=len(names))
        at = at.argsort().argsort() / max(len(names), 1)
    return {names[i]: row for row, i in enumerate(at.argsort())}


def _term_counts(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """Per document its id, number of terms, and the query terms it has with how often it has them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.zeros(len(batch), np.int64)
            keys, held, done = [], 0, [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
            for i, text in enumerate(batch["text"]):
                for words in word_blocks(text.as_py(), table=TERM_BYTES):
                    lengths[i] += len(words)
                    found = np.fromiter(map(rows.get, words, repeat(-1)), np.int64, len(words))
                    keys.append(found[found >= 0] + i * len(rows))
                    held += len(words)
                    if held > BATCH_WORDS:
                        done.append(np.unique(np.concatenate(keys), return_counts=True))
                        keys, held = [], 0
            if keys:
                done.append(np.unique(np.concatenate(keys), return_counts=True))
            key, part = np.unique(np.concatenate([k for k, _ in done]), return_inverse=True)
            times = np.bincount(part, np.concatenate([n for _, n in done]), len(key)).astype(np.int64)
            starts = np.searchsorted(key, np.arange(len(batch) + 1) * len(rows)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(lengths), pa.ListArray.from_arrays(starts, pa.array((key % len(rows)).astype(np.int32))),
                pa.ListArray.from_arrays(starts, pa.array(times)),
            ], ["id", "n", "terms", "times"])

    return docs.mapInArrow(counted, "id long, n long, terms array<int>, times array<long>")


def _flat(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Ids, factors, and the documents' numbers, terms and counts in one array each."""
    table = pa.Table.from_batches(batches).combine_chunks()
    ids = table["id"].fill_null(NO_ID).to_numpy()
    sizes = np.concatenate([b["terms"].value_lengths().to_numpy(zero_copy_only=False) for b in batches])
    terms_, times = (np.concatenate([b[c].flatten().to_numpy() for b in batches]) for c in ("terms", "times"))
    return ids, table["m"].to_numpy(), np.repeat(np.arange(len(ids)), sizes), terms_, times


def _best_of_blocks(counts: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], height: int, keep: int) -> DataFrame:
    """``(query, id, score)`` of the best documents of each task."""

    def search_block(batches: list[pa.RecordBatch], tops: list[Top]) -> None:
        ids, m, doc, term, times = _flat(batches)
        if not len(term):
            return
        impact = 1_000_000_000 * times // (1000 * times + 12 * m[doc])
        # Documents with similar terms become neighbours, so that ranges of them have tight bounds.
        order = np.argsort(np.bincount(doc, term, len(ids)) / np.maximum(np.bincount(doc, minlength=len(ids)), 1), kind="stable")
        column = np.empty(len(ids), np.int64)
        column[order] = np.arange(len(ids))
        grid = ImpactGrid(term, column[doc], impact, height, len(ids))
        for (rows, weights), top in zip(queries, tops):
            top.names = ids[order]
            if len(rows):
                grid.search(rows, weights, top)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops, waiting, held = [Top(keep) for _ in queries], [], [0, 0]
        for batch in batches:
            if waiting and (held[0] + len(batch) > BLOCK_DOCS or held[1] > BLOCK_COUNTS):
                search_block(waiting, tops)
                waiting, held = [], [0, 0]
            waiting.append(batch)
            held = [held[0] + len(batch), held[1] + len(batch["terms"].flatten())]
        if waiting:
            search_block(waiting, tops)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(len(tops), dtype=np.int32), [len(t.ids) for t in tops])),
            pa.array(np.concatenate([t.ids for t in tops])), pa.array(np.concatenate([t.scores for t in tops])),
        ], ["query", "id", "score"])

    return counts.mapInArrow(best, "query int, id long, score long")


def _search_some(docs: DataFrame, items: list[Row], item_type: str, keep: int) -> DataFrame:
    spark = docs.sparkSession
    queries = [Counter(terms(item["text"])) for item in items]
    rows = _numbered_terms(queries)
    counts = stored(_term_counts(docs, rows)) if rows else docs.select("id", F.lit(0).cast("long").alias("n")).limit(0)
    total = counts.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    schema = f"item {item_type}, query int"
    names = spark.createDataFrame([(item["item"], i) for i, item in enumerate(items)], schema)
    if not rows or not total["docs"]:
        return names.select("item", "query", F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    holding = dict(counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = [math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(rows))]
    paths = []
    for query in queries:
        found = [(rows[t], n * weight[rows[t]]) for t, n in query.items() if holding.get(rows[t])]
        paths.append(tuple(np.array([pair[k] for pair in found], np.int64) for k in range(2)))
    m = F.expr(f"75 + (25 * n * {total['docs']}L) div {total['terms']}L")
    best = _best_of_blocks(counts.where("n > 0").select("id", m.alias("m"), "terms", "times"), paths, len(rows), keep)
    return best.join(F.broadcast(names), "query").select("item", "query", "id", "score")


def search(docs: DataFrame, items: DataFrame, keep: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id") -> DataFrame:
    """``(item, rank, id, score)``: the ``keep`` best documents with a score above 0 for every row of ``items``.

    Terms are runs of letters, digits and characters beyond ASCII, with A to Z
    in lower case. A term weighs more the fewer documents have it, and counts
    more the more often it occurs in a document, less in long ones. All figures
    are integers. Equal scores are ordered by id, a missing id last; ids are
    integers. Null and empty texts match nothing, repeated documents are ranked
    one after the other, and repeated items are answered each.

    Items are taken in blocks of about :data:`QUERY_CHARS` characters, as their
    terms are sent to every task. Each block reads the documents once.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col("text"))
    blocks = int(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    part = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    kind, found = asked.schema["item"].dataType.simpleString(), []
    for i in range(blocks):
        some = _search_some(texts, asked.where(part == i).collect(), kind, keep)
        found.append(some.withColumn("block", F.lit(i)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select(F.col("item").alias(item_col), "rank", F.nullif("id", F.lit(int(NO_ID))).alias(id_col), "score")
