"""Long passages that occur more than once in a corpus, found with run-length compressed indexes.

A repeat of 400 bytes can lie anywhere, so texts are first cut into runs: all
400-byte windows that share the same smallest hash of a short string belong to
one run, and equal windows always fall under the same hash. Runs with equal
contents repeat as a whole and need no further look. The distinct contents
under one hash are indexed together: in the Burrows-Wheeler transform of their
suffixes, every longest match begins at the end of a run of equal characters, so
comparing the texts at those sampled places, and nowhere else, marks all
repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

WINDOW = 400
SEED_BYTES = 32
SLACK = 16
SEEDS = WINDOW - SEED_BYTES + 1
BLOCK_BYTES = 1 << 20
INDEX_BYTES = 2 << 20
# Most different contents that one index holds under the same key, and how finely the others are cut again.
MOST_CONTENTS = 1000
NARROWER = (48, 6, 1)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _seed_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``SEED_BYTES`` bytes from each place on."""
    hashes, width = data.astype(np.uint64), 1
    while width < SEED_BYTES:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(31)
        width *= 2
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def _window_minima(hashes: np.ndarray) -> np.ndarray:
    """Smallest hash in each window of ``WINDOW`` bytes."""
    width, places = 1, SEEDS
    while 2 * width <= places:
        hashes = np.minimum(hashes[:-width], hashes[width:])
        width *= 2
    return np.minimum(hashes[:len(hashes) - places + width], hashes[places - width:])


def window_runs(texts: list[bytes]) -> Iterator[tuple[int, int, int, int, int, bool]]:
    """``(text, start, windows, key, content, inner)`` of the runs of each text.

    ``inner`` tells that the smallest hash occurs more than once in the run, so
    that the run may repeat within itself. Very long texts are worked on in pieces; a run cut there only has other
    contents than its copies, which the index settles.
    """
    pieces = [(i, start, text[start:start + BLOCK_BYTES + WINDOW - 1])
              for i, text in enumerate(texts) for start in range(0, max(len(text) - WINDOW + 1, 0), BLOCK_BYTES)]
    while pieces:
        size = count = 0
        while count < len(pieces) and size <= BLOCK_BYTES:
            size += len(pieces[count][2])
            count += 1
        block, pieces = pieces[:count], pieces[count:]
        joined = b"".join(p for _, _, p in block)
        hashes = _seed_hashes(np.frombuffer(joined, np.uint8))
        minima = _window_minima(hashes)
        change = np.flatnonzero(minima[1:] != minima[:-1]) + 1
        offset = 0
        for text, start, piece in block:
            last = offset + len(piece) - WINDOW + 1
            inside = change[np.searchsorted(change, offset, "right"):np.searchsorted(change, last)].tolist()
            for low, high in zip([offset, *inside], [*inside, last]):
                content = xxhash.xxh3_64_intdigest(joined[low:high + WINDOW - 1])
                inner = np.count_nonzero(hashes[low:high + SEEDS - 1] == minima[low]) > 1
                yield text, start + low - offset, high - low, _signed(int(minima[low])), _signed(content), inner
            offset += len(piece)


def _suffix_order(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes, and the rank of each by its first 256 bytes or more, by doubling the compared length.

    Equal suffixes share the first place of their group as rank, and only
    groups of several are sorted again.
    """
    n = len(text)
    key, width = text.astype(np.uint64), 1
    while width < 8:
        key = key << np.uint64(8 * width) | np.append(key[width:], np.zeros(min(width, n), np.uint64))[:n]
        width *= 2
    order, places, ranks, at_256 = np.argsort(key), np.arange(n), np.empty(n, np.int64), None
    key = key[order]
    while True:
        new = np.append(True, key[1:] != key[:-1])
        ranks[order[places]] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        if at_256 is None and width >= 256:
            at_256 = ranks.copy()
        places = places[~(new & np.append(new[1:], True))]
        if not len(places):
            return order, ranks if at_256 is None else at_256
        suffixes = order[places]
        after = np.where(suffixes + width < n, ranks[np.minimum(suffixes + width, n - 1)] + 1, 0)
        key = ranks[suffixes] * (n + 1) + after
        sort = np.argsort(key)
        order[places], key = suffixes[sort], key[sort]
        width *= 2


def repeated_intervals(contents: list[bytes]) -> list[tuple[int, int, int]]:
    """``(content, start, end)`` of the stretches of ``WINDOW`` bytes or more that occur elsewhere in ``contents``."""
    lengths = np.array([len(c) for c in contents])
    ends = np.cumsum(lengths + 1) - 1
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    owner = np.repeat(np.arange(len(contents)), lengths + 1)
    suffixes, at_256 = _suffix_order(text)
    transform = text[suffixes - 1]
    begins = np.zeros(len(text), bool)
    begins[np.append([0], ends[:-1] + 1)] = True
    samples = np.flatnonzero((transform[1:] != transform[:-1]) | begins[suffixes[1:]] | begins[suffixes[:-1]])
    one, two = suffixes[samples + 1], suffixes[samples]
    room = np.minimum(ends[owner[one]] - one, ends[owner[two]] - two)
    far = WINDOW - 256
    fits = np.flatnonzero(room >= WINDOW)
    one, two, room = one[fits], two[fits], room[fits]
    same = (at_256[one] == at_256[two]) & (at_256[one + far] == at_256[two + far])
    found = []
    for a, b, most in zip(one[same].tolist(), two[same].tolist(), room[same].tolist()):
        differ = text[a:a + most] != text[b:b + most]
        length = int(differ.argmax()) if differ.any() else most
        for place in (a, b):
            start = place - int(ends[owner[place]] - lengths[owner[place]])
            found.append((int(owner[place]), start, start + length))
    return found


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = list(window_runs([t.encode("utf-8") for t in batch["text"]]))
        runs = pd.DataFrame(rows, columns=["row", "start", "windows", "key", "content", "inner"]).astype("int64")
        runs["row"] = batch["row"].to_numpy()[runs["row"]]
        yield runs


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, text, runs in zip(batch["row"], batch["text"], batch["runs"]):
            data = text.encode("utf-8")
            yield pd.DataFrame({
                "row": row, "start": [r["start"] for r in runs], "key": [r["key"] for r in runs],
                "bytes": [data[r["start"]:r["start"] + r["windows"] + WINDOW - 1] for r in runs]})


def may_repeat(contents: list[bytes]) -> np.ndarray:
    """False for contents that share no ``WINDOW`` bytes with another one, nor within themselves.

    Holds for contents whose windows all have the same smallest hash: equal
    windows then have it at the same place. So contents are told apart by the
    bytes around each place of their smallest hash, up to ``SLACK`` bytes
    short of a window, for every ``SLACK``-th way to lay a window over it.
    """
    lengths = np.array([len(c) for c in contents])
    begins = np.cumsum(lengths) - lengths
    hashes = _seed_hashes(np.frombuffer(b"".join(contents), np.uint8))
    owner = np.repeat(np.arange(len(contents)), lengths)[:len(hashes)]
    inside = np.arange(len(hashes)) <= (begins + lengths - SEED_BYTES)[owner]
    least = np.minimum.reduceat(np.where(inside, hashes, np.uint64(2**64 - 1)), begins)
    places = np.flatnonzero(inside & (hashes == least[owner]))
    first, last = begins[owner[places]], (begins + lengths - SEED_BYTES)[owner[places]]
    span = WINDOW - SEED_BYTES - SLACK
    repeats = np.zeros(len(contents), bool)
    for left in range(0, span + 1, SLACK):
        fits = (places - left >= first) & (places - left + span <= last)
        at, key = places[fits] - left, np.zeros(np.count_nonzero(fits), np.uint64)
        for step in range(0, span + 1, SEED_BYTES):
            key = (key ^ key >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + hashes[at + step]
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        repeats[owner[at[count[same] > 1]]] = True
    return repeats


def _index(group: pd.DataFrame) -> pd.DataFrame:
    group = group[may_repeat(group["bytes"].tolist())]
    if group.empty:
        return pd.DataFrame({"row": [], "low": [], "high": []}, dtype="int64")
    found = np.array(repeated_intervals(group["bytes"].tolist()), np.int64).reshape(-1, 3)
    start = group["start"].to_numpy()[found[:, 0]]
    return pd.DataFrame({"row": group["row"].to_numpy()[found[:, 0]], "low": start + found[:, 1], "high": start + found[:, 2]})


def _narrowed(step: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut contents again, so that fewer of them share a key.

    The first place of the smallest hash in a window gives the window a
    position in its surroundings. ``step`` neighbouring positions form a run,
    and the bytes that all their windows share are its key; with a step of one
    the key is the whole window.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, start, data in zip(batch["row"], batch["start"], batch["bytes"]):
                hashes = _seed_hashes(np.frombuffer(data, np.uint8))
                places = np.flatnonzero(hashes == hashes.min())
                window = np.arange(len(data) - WINDOW + 1)
                first = places[np.searchsorted(places, window)]
                run = (first - window) // step
                begins = np.flatnonzero(np.diff(first * SEEDS + run, prepend=-1))
                low, high = first[begins] - run[begins] * step, first[begins] - (run[begins] + 1) * step + 1 + WINDOW
                ends = np.append(begins[1:], len(window)) + WINDOW - 1
                yield pd.DataFrame({
                    "row": row, "start": start + begins,
                    "key": [_signed(xxhash.xxh3_64_intdigest(data[max(a, 0):b])) for a, b in zip(low, high)],
                    "bytes": [data[a:b] for a, b in zip(begins, ends)]})

    return cut


def _differing(contents: DataFrame) -> DataFrame:
    """Intervals that repeat among ``(row, start, key, bytes)``, whose contents all differ under a key.

    Keys with many contents are narrowed until few remain under each.
    """
    found = []
    for step in (*NARROWER, None):
        size = contents.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
        kinds = contents.groupBy("key").agg(F.count("*").alias("kinds"))
        contents = contents.join(kinds.where("kinds > 1"), "key", "left")
        small = contents.where(F.coalesce("kinds", F.lit(1)) <= (MOST_CONTENTS if step else size))
        index = F.pmod(F.xxhash64("key"), F.lit(size // INDEX_BYTES + 1)).alias("index")
        found.append(small.groupBy(index).applyInPandas(_index, "row long, low long, high long"))
        large = contents.where(F.col("kinds") > MOST_CONTENTS)
        if step is None or large.isEmpty():
            break
        parts = stored(large.mapInPandas(_narrowed(step), "row long, start long, key long, bytes binary")
                       .withColumn("content", F.xxhash64("bytes")))
        counts = parts.groupBy("key", "content").agg(F.count("*").alias("n"))
        found.append(parts.join(counts.where("n > 1"), ["key", "content"]).select(
            "row", F.col("start").alias("low"), (F.col("start") + F.octet_length("bytes")).alias("high")))
        several = counts.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1").select("key")
        contents = stored(parts.join(several, "key").dropDuplicates(["key", "content"]).drop("content"))
    return reduce(DataFrame.unionByName, found)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``(row, spans)``: byte intervals ``(low, high)`` to remove, for rows ``(row, text)`` that have any.

    Equal rows share a number and are counted as often as they occur.
    """
    runs = stored(docs.mapInPandas(_runs, "row long, start long, windows long, key long, content long, inner long"))
    contents = runs.groupBy("key", "content").agg(
        F.count("*").alias("n"), F.max("inner").alias("inner"), F.min(F.struct("row", "start", "windows")).alias("first"))
    keys = contents.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("n").alias("all"), F.max("inner").alias("any_inner"))
    contents = stored(contents.join(keys.where("all > 1 or any_inner = 1"), "key"))
    whole = runs.join(contents.where("n > 1").select("key", "content"), ["key", "content"]).select(
        "row", F.col("start").alias("low"), (F.col("start") + F.col("windows") + WINDOW - 1).alias("high"))

    differing = contents.where("kinds > 1 or inner = 1").select("first.*", "key")
    wanted = differing.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "key")).alias("runs"))
    texts = docs.join(wanted, "row").dropDuplicates(["row"])
    cut = stored(texts.mapInPandas(_cut, "row long, start long, key long, bytes binary"))
    spans = whole.unionByName(_differing(cut))
    return spans.groupBy("row").agg(F.array_sort(F.collect_set(F.struct("low", "high"))).alias("spans"))


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data, merged = text.encode("utf-8"), []
            for span in spans if spans is not None else ():
                if merged and span["low"] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span["high"])
                else:
                    merged.append([span["low"], span["high"]])
            edges = [0, *(e for span in merged for e in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(data), [{"low": a, "high": b} for a, b in merged], kept))
        yield pd.DataFrame({"id": batch["id"], "n_bytes": [r[0] for r in rows], "removed": [r[1] for r in rows],
                            "kept": [r[2] for r in rows]})


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, removed, kept)`` for every row of ``docs``.

    ``removed`` lists the byte intervals covered by 400-byte strings that also
    start elsewhere in the corpus, the same text included; ``kept`` holds the
    other bytes. Every copy goes, not all but one. Texts are taken as UTF-8;
    null and empty texts have nothing to remove; repeated rows are copies of
    each other. Where very many different surroundings share a string they are
    cut more finely, so no task holds all of them.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("id", "text"))
    spans = repeated_spans(rows.where(F.octet_length("text") >= WINDOW).select("row", "text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.join(spans, "row", "left").select("id", "text", "spans").mapInPandas(
        _remove, f"id {kind}, n_bytes long, removed array<struct<low:long,high:long>>, kept binary",
    ).withColumnRenamed("id", id_col)
