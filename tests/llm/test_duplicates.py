"""SimHash groups, repeated passages and linked vectors against brute force."""

import re
from collections import Counter

import numpy as np
import xxhash

from sensorlake.llm import embedding_duplicates, repeated_passages, simhash


def components(links):
    """Smallest index reachable from each row of a square matrix of links."""
    low = np.arange(len(links))
    while True:
        least = np.minimum(low, np.where(links, low, len(links)).min(axis=1, initial=len(links)))
        if (least == low).all():
            return low.tolist()
        low = least


def plain_fingerprint(text):
    words = [w.encode().lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates(docs, texts):
    prints = [plain_fingerprint(t) for t in texts]
    links = np.array([[(a ^ b).bit_count() <= 3 for b in prints] for a in prints])
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [int(got[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == components(links)
    kept = simhash.without_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(components(links)))


def test_fingerprint_of_texts_longer_than_a_block(texts):
    text = " ".join(t or "" for t in texts[8:])
    words = text.encode().split()
    assert simhash.text_fingerprint(text, 3) & (1 << 64) - 1 == plain_fingerprint(text)
    assert [w for b in simhash.word_blocks(text, 100) for w in b] == words


def plain_repeats(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[p:p + 400] for t in data for p in range(len(t) - 399))
    kept = []
    for t in data:
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 399):
            if seen[t[p:p + 400]] > 1:
                gone[p:p + 400] = True
        kept.append(bytes(np.frombuffer(t, np.uint8)[~gone]))
    return kept


def test_repeated_passages(docs, texts, monkeypatch):
    want = plain_repeats(texts)
    for most in (1000, 2):  # the second cuts crowded keys more finely
        monkeypatch.setattr(repeated_passages, "MOST_CONTENTS", most)
        got = {r["doc_id"]: r for r in repeated_passages.without_repeats(docs).collect()}
        assert [bytes(got[i]["kept"]) for i in range(len(texts))] == want
        assert all(r["n_bytes"] - sum(s["high"] - s["low"] for s in r["removed"]) == len(r["kept"]) for r in got.values())


def test_linked_vectors(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 24))
    close = base[:20] + draw.normal(size=(20, 24)) * 0.15
    rows = [*base.tolist(), *close.tolist(), base[0].tolist(), base[0].tolist()]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0] * 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    x = np.array(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = np.pad(x @ x.T >= 0.95, (0, len(odd)))
    np.fill_diagonal(links, False)
    got = {r["vec_id"]: r for r in embedding_duplicates.linked_vectors(df).collect()}
    assert [got[i]["n_links"] for i in range(len(links))] == links.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(len(links))] == components(links)


def test_empty_tables(spark, no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert repeated_passages.without_repeats(no_docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_duplicates.linked_vectors(vectors).count() == 0
