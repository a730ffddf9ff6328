"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics (lengths, shares of
symbols and capitals, repetition). Per class, the mean and covariance come from
one distributed sum over the labelled documents; covariances are shrunk towards
the pooled variances. A text's score is the posterior of the good class, from
the two Mahalanobis distances and log determinants, with the Cholesky factors
computed once per model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import word_blocks

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
STATISTICS = (
    "log_words", "word_length", "symbols", "exclamations", "capitals", "digits", "stops",
    "distinct_words", "top_word", "repeated_neighbours", "log_line_words",
)


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``."""
    counts: Counter[bytes] = Counter()
    words = letters = repeated = symbols = exclamations = capitals = digits = stops = 0
    last = b""
    for block in word_blocks(text):
        counts.update(block)
        joined = b"".join(block)
        words += len(block)
        letters += len(joined)
        repeated += sum(map(eq, block, [last, *block]))
        last = block[-1] if block else last
        symbols += len(joined) - len(joined.translate(None, SYMBOLS))
        exclamations += joined.count(b"!")
        capitals += len(joined) - len(joined.translate(None, CAPITALS))
        digits += len(joined) - len(joined.translate(None, DIGITS))
        stops += joined.count(b".")
    lines = (text or "").count("\n") + 1
    n = max(words, 1)
    return [
        np.log1p(words), np.log1p(letters / n), np.sqrt(symbols / n), np.sqrt(exclamations / n),
        np.sqrt(capitals / max(letters, 1)), np.sqrt(digits / max(letters, 1)), np.sqrt(stops / n),
        np.log(len(counts) + 1) / np.log(n + 2), np.sqrt(max(counts.values(), default=0) / n),
        np.sqrt(repeated / n), np.log1p(n / lines),
    ]


def statistics(text: Column) -> Column:
    """Column of statistics vectors of a text column."""

    @F.pandas_udf("array<double>")
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_statistics(t) for t in texts], dtype=object)

    return vectors(text)


@dataclass(frozen=True)
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the bad (0) and good (1) class."""

    means: np.ndarray
    whitening: np.ndarray
    log_weights: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of ``x``."""
        logs = [w - 0.5 * np.square((x - m) @ f.T).sum(axis=1)
                for m, f, w in zip(self.means, self.whitening, self.log_weights)]
        return 1.0 / (1.0 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit(labelled: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit on columns ``label`` (0 or 1) and ``x`` (statistics); None unless both classes occur.

    Only the sums of each class reach Spark's driver: one row per class,
    whatever the number of documents.
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x = F.col("x")
    sums = (
        labelled.where(F.col("label").isin(0, 1)).groupBy("label")
        .agg(F.count("*").alias("n"), F.array(*[F.sum(x[i]) for i in range(k)]).alias("s"),
             F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("ss"))
        .orderBy("label").collect()
    )
    if len(sums) < 2:
        return None
    counts = np.array([r["n"] for r in sums], float)
    means = np.array([r["s"] for r in sums]) / counts[:, None]
    covariances = np.zeros((2, k, k))
    for c, row in enumerate(sums):
        for (i, j), total in zip(pairs, row["ss"]):
            covariances[c, i, j] = covariances[c, j, i] = total / counts[c] - means[c, i] * means[c, j]
    pooled = np.diag(np.einsum("c,cii->i", counts / counts.sum(), covariances) + 1e-4)
    shrunk = (1 - shrinkage) * covariances + shrinkage * pooled
    factors = np.linalg.cholesky(shrunk)
    log_roots = np.log(np.einsum("cii->ci", factors)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(counts / counts.sum()) - log_roots)


def score(x: Column, model: Discriminant | None) -> Column:
    """Posterior of the good class for a column of statistics; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def posteriors(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.posterior(np.stack(vectors.to_numpy())) if len(vectors) else [], dtype="float64")

    return posteriors(x)


def score_text(text: Column, model: Discriminant | None) -> Column:
    """Posterior of the good class straight from a text column."""
    return score(statistics(text), model)


def training_rows(vectors: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``(label, x)`` of the labelled documents; ``vectors`` has the id and ``x``."""
    labels = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("label")).where("label is not null")
    return vectors.select(id_col, "x").join(labels, id_col).select("label", "x")
