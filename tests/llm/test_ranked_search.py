"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from sensorlake.llm import ranked_search
from sensorlake.llm.impact_grid import ImpactGrid, Top

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_search(docs, items, keep):
    counts = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    holding = Counter(t for _, c, _ in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c, n in counts:
            m = 100 - 25 + 25 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in TERM.findall((text or "").translate(LOWER)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:keep], 1)]
    return out


def key(row):
    return row[0] is None, row[0] or 0, row[1], row[3]


def test_equals_scoring_every_document(spark, texts, docs, no_docs, monkeypatch):
    draw = random.Random(4)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()] + [(None, texts[20]), (3000, texts[20]), (3000, texts[20].upper())]
    words = " ".join(t for t in texts if t).split()
    items = [(i, " ".join(draw.choice(words) for _ in range(draw.randint(1, 60)))) for i in range(30)]
    items += [(100, None), (101, ""), (102, "nowhere-to-be-found"), (5, texts[20]), (5, texts[20]), (None, "É a b\u0085c word")]
    df = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 2) for i, t in items], "item_id long, text string, rank int")
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 4000)  # several blocks of queries
    got = [tuple(r) for r in ranked_search.search(df, asked, keep=7).collect()]
    assert sorted(got, key=key) == sorted(plain_search(rows, items, 7), key=key)
    assert ranked_search.search(no_docs, asked).count() == 0
    assert ranked_search.search(df, asked.limit(0)).count() == 0


def test_grid_finds_the_best_columns():
    draw = np.random.default_rng(3)
    for height, width in ((1, 1), (1, 40), (37, 3), (50, 700), (300, 9)):
        dense = draw.integers(1, 1000, (height, width)) * (draw.random((height, width)) < 0.2)
        dense[0, 0] = 5
        rows, columns = np.nonzero(dense)
        grid = ImpactGrid(rows, columns, dense[rows, columns], height, width)
        for _ in range(10):
            some = draw.choice(height, min(height, 8), replace=False)
            weights = draw.integers(0, 20, len(some))
            top = Top(5)
            top.names = np.arange(width)
            grid.search(some, weights, top)
            scores = weights @ dense[some]
            best = [i for i in np.lexsort((np.arange(width), -scores))[:5] if scores[i] > 0]
            assert top.ids.tolist() == best and top.scores.tolist() == scores[best].tolist()
