"""Language identification with unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, computed by
the forward algorithm; a text's is the product over its words. The piece
probabilities come from expectation-maximisation over the words of documents
whose language is known.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

WORD = regex.compile(r"\p{L}+")
UNKNOWN = "und"
# Words up to this many bytes are scored together, and only they take part in fitting.
SHORT_BYTES = 32
RESCALED_EVERY = 16
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Characters predicted at a time, so that words common to many texts are scored once.
PREDICTED_CHARS = 8_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of all beginnings of pieces, in order, with the piece's number or -1 if it is only a beginning."""

    hashes: np.ndarray
    numbers: np.ndarray
    size: int
    longest: int

    def follow(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` are beginnings of pieces, and the numbers of these."""
        found = np.minimum(np.searchsorted(self.hashes, keys), len(self.hashes) - 1)
        known = self.hashes[found] == keys
        return known, self.numbers[found[known]]


def _longer(keys: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
    return keys * _FACTOR + next_bytes + np.uint64(1)


@lru_cache(maxsize=2)
def pieces(path: str) -> Vocabulary:
    """The vocabulary's pieces, of any length, that can occur in lower-case words; a leading space is left off."""
    with open(path, "rb") as lines:
        tokens = {base64.b64decode(line.split()[0]).removeprefix(b" ") for line in lines}
    tokens = sorted(t for t in tokens if t and all(97 <= b <= 122 or b > 127 for b in t))
    numbers: dict[int, int] = {}
    for number, token in enumerate(tokens):
        key = 0
        for i, byte in enumerate(token, 1):
            key = (key * int(_FACTOR) + byte + 1) % (1 << 64)
            if i == len(token) or key not in numbers:
                numbers[key] = number if i == len(token) else -1
    keys = np.array(sorted(numbers), np.uint64)
    return Vocabulary(keys, np.array([numbers[int(k)] for k in keys]), len(tokens), max(map(len, tokens), default=1))


def _batches(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and bytes of the words of up to ``SHORT_BYTES`` bytes, those of equal length together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(lengths[lengths <= SHORT_BYTES]):
        rows = np.flatnonzero(lengths == n)
        for part in np.array_split(rows, len(rows) * n // 100_000 + 1):
            yield part, np.frombuffer(b"".join(words[r] for r in part), np.uint8).reshape(len(part), n).astype(np.uint64)


Edge = tuple[int, int, np.ndarray, np.ndarray]


def _edges(text: np.ndarray, vocabulary: Vocabulary) -> list[Edge]:
    """``(start, end, words, pieces)`` of the cut-outs that are pieces, by their end."""
    edges = []
    for start in range(text.shape[1]):
        words, keys = np.arange(len(text)), np.zeros(len(text), np.uint64)
        for end in range(start + 1, text.shape[1] + 1):
            keys = _longer(keys, text[words, end - 1])
            known, numbers = vocabulary.follow(keys)
            words, keys = words[known], keys[known]
            if not len(words):
                break
            whole = numbers >= 0
            if whole.any():
                edges.append((start, end, words[whole], numbers[whole]))
    return sorted(edges, key=lambda e: e[1])


def _log_long(word: bytes, vocabulary: Vocabulary, p: np.ndarray) -> np.ndarray:
    """Log probability of one long word, with the running sums rescaled on the way."""
    text = np.frombuffer(word, np.uint8).astype(np.uint64)
    starts, keys, edges = np.arange(len(text)), np.zeros(len(text), np.uint64), []
    for width in range(1, vocabulary.longest + 1):
        inside = starts + width <= len(text)
        starts, keys = starts[inside], keys[inside]
        keys = _longer(keys, text[starts + width - 1])
        known, numbers = vocabulary.follow(keys)
        starts, keys = starts[known], keys[known]
        edges.append(np.column_stack([starts + width, starts, numbers])[numbers >= 0])
    edges = np.concatenate(edges)
    edges = edges[np.argsort(edges[:, 0], kind="stable")]
    cuts = np.searchsorted(edges[:, 0], np.arange(len(text) + 2))
    total, scale = np.zeros((len(text) + 1, p.shape[1])), np.zeros(p.shape[1])
    total[0] = 1.0
    for end in range(1, len(text) + 1):
        into = edges[cuts[end]:cuts[end + 1]]
        total[end] = (total[into[:, 1]] * p[into[:, 2]]).sum(axis=0)
        if end % RESCALED_EVERY == 0:
            recent = total[max(0, end - vocabulary.longest):end + 1]
            most = recent.max(axis=0)
            recent /= most
            scale += np.log(most)
    return scale + np.log(np.maximum(total[-1], 1e-300))


def _forward(edges: list[Edge], text: np.ndarray, p: np.ndarray) -> list[np.ndarray]:
    total = [np.zeros((len(text), p.shape[1])) for _ in range(text.shape[1] + 1)]
    total[0] += 1.0
    for start, end, words, piece in edges:
        total[end][words] += total[start][words] * p[piece]
    return total


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column per language."""

    path: str
    languages: tuple[str, ...]
    p: np.ndarray

    def log_words(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language."""
        logs, coded, vocabulary = np.zeros((len(words), len(self.languages))), [w.encode("utf-8") for w in words], pieces(self.path)
        for place, text in _batches(coded):
            logs[place] = np.log(np.maximum(_forward(_edges(text, vocabulary), text, self.p)[-1], 1e-300))
        for i, word in enumerate(coded):
            if len(word) > SHORT_BYTES:
                logs[i] = _log_long(word, vocabulary, self.p)
        return logs

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece; ``counts`` has a column per language."""
        uses = np.zeros(self.p.shape)
        for place, text in _batches([w.encode("utf-8") for w in words]):
            edges = _edges(text, pieces(self.path))
            forward = _forward(edges, text, self.p)
            backward = [np.zeros_like(forward[0]) for _ in forward[1:]] + [np.ones_like(forward[0])]
            for start, end, word, piece in sorted(edges, key=lambda e: -e[0]):
                backward[start][word] += self.p[piece] * backward[end][word]
            share = counts[place] / np.maximum(forward[-1], 1e-300)
            for start, end, word, piece in edges:
                np.add.at(uses, piece, forward[start][word] * self.p[piece] * backward[end][word] * share[word])
        return uses


def fit(docs: DataFrame, path: str, text_col: str = "text", lang_col: str = "lang",
        max_documents: int = 20_000, rounds: int = 3) -> LanguageModel | None:
    """Fit on the documents with a language; None if there are none.

    About ``max_documents`` of them are used at most, an equal share for each
    language, picked by the hash of their text. Languages are told apart
    exactly as they are written. Word counts and expected piece counts are
    aggregated in Spark; its driver holds one number per piece and language.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, max_documents / len(languages) / sizes[k])])
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    words = stored(
        picked.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
        .groupBy("word").agg(F.array(*[F.count_if(F.col("lang") == k) for k in languages]).alias("counts")))
    size = pieces(path).size
    p = np.full((size, len(languages)), 1.0 / size)
    for _ in range(rounds):
        model = LanguageModel(path, languages, p)

        def uses(batches: Iterator[pd.DataFrame], model: LanguageModel = model) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, len(languages)))
            for batch in batches:
                if len(batch):
                    total += model.expected(batch["word"].tolist(), np.stack(batch["counts"].to_numpy()).astype(float))
            piece = np.flatnonzero(total.any(axis=1))
            yield pd.DataFrame({"piece": piece, "uses": list(total[piece])})

        sums = words.mapInPandas(uses, "piece long, uses array<double>").groupBy("piece").agg(
            F.array(*[F.sum(F.col("uses")[i]) for i in range(len(languages))]).alias("uses")).toPandas()
        total = np.full((size, len(languages)), 0.1)
        if len(sums):
            total[sums["piece"].to_numpy()] += np.stack(sums["uses"].to_numpy())
        p = total / total.sum(axis=0)
    return LanguageModel(path, languages, p)


def predict(text: Column, model: LanguageModel | None) -> Column:
    """``(lang, score)``: the likeliest language and its posterior under equal priors.

    Texts that are null or have no letter, and all texts without a model, get
    ``und`` with score 0. Of equally likely languages the first in order of
    their names is taken, and equal texts get equal results.
    """

    @F.pandas_udf("lang string, score double")
    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            part = texts.str.len().fillna(0).cumsum() // PREDICTED_CHARS
            yield pd.concat([_predict(t, model) for _, t in texts.groupby(part.to_numpy())] or [_predict(texts, None)])

    return languages(text)


def _predict(texts: pd.Series, model: LanguageModel | None) -> pd.DataFrame:
    found = [WORD.findall((t or "").lower()) for t in texts] if model else [[] for _ in texts]
    if not any(found):
        return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))})
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
    owner = np.repeat(np.arange(len(found)), [len(ws) for ws in found])
    logs = model.log_words(list(words))
    total = np.stack([np.bincount(owner, logs[codes, k], len(found)) for k in range(len(model.languages))], axis=1)
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    best = odds.argmax(axis=1)
    empty = np.array([not ws for ws in found])
    return pd.DataFrame({"lang": np.where(empty, UNKNOWN, np.array(model.languages, object)[best]),
                         "score": np.where(empty, 0.0, odds.max(axis=1) / odds.sum(axis=1))})
