"""Toxicity by a weighted lexicon, matched in one pass after undoing common disguises.

Texts are folded first: look-alike letters, accents and digits used as letters
become plain ones. The lexicon holds beginnings of words whose documents are
labelled toxic far more often than others; an Aho-Corasick automaton finds all
of them at once, leaving out harmless phrases. The matched weight per word of
text gives the score.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

# Letters of other scripts, digits and signs that stand for a Latin letter; "l" and "1" both read as "i".
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ε": "e", "ι": "i", "ν": "v", "ρ": "p", "τ": "t",
    "υ": "u", "κ": "k", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "l": "i",
}
# Phrases in which a word of the lexicon does no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "clown fish", "clown nose")
SHORTEST, LONGEST = 4, 9


class _Folding(dict):
    """Translation table that folds each new character once: plain lower-case letters, or a space."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", chr(code).lower())
        letters = (LOOK_ALIKES.get(c, c) for c in plain if not unicodedata.combining(c))
        self[code] = folded = "".join(c if c.isalpha() else " " for c in letters) or ""
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The text as plain letters and single characters of space, beginning with a space."""
    return " " + (text or "").translate(_FOLDING)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of word beginnings, and the logistic curve over a text's matched weight."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...]
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


@lru_cache(maxsize=2)
def _automaton(model: ToxicityModel) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term, weight in model.weights:
        matcher.add_word(" " + term, (len(term), weight))
    for phrase in model.exceptions:
        matcher.add_word(fold(phrase), (len(phrase), 0.0))
    matcher.make_automaton()
    return matcher


def measures(text: str | None, model: ToxicityModel) -> tuple[float, float]:
    """Logarithms of the matched weight and of the matched weight per hundred words.

    Of the terms that begin at the same word the heaviest counts; none counts
    at a word where an exception begins.
    """
    folded = fold(text)
    found: dict[int, float] = {}
    for end, (length, weight) in _automaton(model).iter(folded):
        start = end - length
        found[start] = 0.0 if weight == 0.0 or found.get(start) == 0.0 else max(weight, found.get(start, 0.0))
    total = sum(found.values())
    return float(np.log1p(total)), float(np.log1p(100 * total / max(1, len(folded.split())))) if total else 0.0


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents per word beginning and label, summed over each batch."""
    for batch in batches:
        counts: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"]):
            words = set(fold(text).split())
            counts[label].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_documents: int = 12_000, max_terms: int = 2_000, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel | None:
    """Learn the lexicon and the curve from labelled documents; None unless both labels occur.

    At most ``max_documents`` labelled documents are used, those with the
    smallest hashes of their ids, and the ``max_terms`` heaviest terms. A term
    needs five toxic documents and odds of at least ten to one.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    picked = labels.orderBy(F.xxhash64("id"), "id").limit(max_documents)
    texts = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .join(F.broadcast(picked), "id").select("text", "label"))
    sizes = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    counts = texts.mapInPandas(_term_counts, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    heavy = counts.where("toxic >= 5").withColumn("weight", odds).where(F.col("weight") > np.log(10))
    rows = heavy.orderBy(F.desc("toxic"), F.length("term"), "term").limit(max_terms).collect()
    model = ToxicityModel(tuple((r["term"], r["weight"]) for r in rows), exceptions)

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [measures(t, model) for t in batch["text"]]
            yield pd.DataFrame({"total": [a for a, _ in x], "rate": [b for _, b in x], "label": batch["label"]})

    x = texts.mapInPandas(measured, "total double, rate double, label int").toPandas()
    return ToxicityModel(model.weights, exceptions, _logistic(x[["total", "rate"]].to_numpy(), x["label"].to_numpy()))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30) -> tuple[float, float, float]:
    """Weights and intercept of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(3), x.T @ (y - p) - w)
    return tuple(float(v) for v in w)


def score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability that a text is toxic; 0 without a model. Null texts score like empty ones."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([(*measures(t, model), 1.0) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array(model.curve), -30, 30))))

    return scores(text)
