"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

Texts are split by the vocabulary's pattern and each distinct piece is encoded
once per batch. Pieces of similar length lie in one padded matrix of token ids;
each round every row merges its leftmost pair of lowest rank, ranks of pairs come
from a hash table, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabulary's training split texts before merging bytes.
SPLIT = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_BREAK = regex.compile(r"(?<=\S)(?=\s)")
NO_MERGE = np.int32(2**31 - 1)
BLOCK_CHARS = 1 << 19
CACHED_PIECES = 100_000
LONG_PIECE = 512
ROUND_TRIP_ROWS = 1000


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        keys, merged = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    merged.append(rank)
        size = 1 << max(4, (4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(65 - size.bit_length()), size - 1
        self.keys, self.merged = np.full(size, -1, np.int64), np.full(size, NO_MERGE, np.int32)
        keys, merged = np.array(keys, np.int64), np.array(merged, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]  # of several keys for a slot the last one stays
            placed = self.keys[slots] == keys
            self.merged[slots[placed]] = merged[placed]
            keys, merged, slots = keys[~placed], merged[~placed], (slots[~placed] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id for each pair; ``NO_MERGE`` where the pair does not merge or a side is padding (-1)."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) << 32 | right).ravel()
        slots = self._slot(keys)
        found = self.keys[slots]
        wrong = np.flatnonzero((found != keys) & (found != -1))
        while len(wrong):
            slots[wrong] = (slots[wrong] + 1) & self.mask
            found = self.keys[slots[wrong]]
            wrong = wrong[(found != keys[wrong]) & (found != -1)]
        merged = np.where((self.keys[slots] == keys) & (keys != -1), self.merged[slots], NO_MERGE)
        return merged.reshape(np.shape(left))


class ByteBpe:
    """Encoder and decoder for one rank file: a base64 token and its rank per line."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = dict(zip(self.ranks.values(), self.ranks))
        self.pairs = PairTable(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}

    def encode_texts(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        done: list[list[bytes]] = [[] for _ in texts]
        waiting: list[tuple[int, list[str]]] = []
        chars = 0
        for i, text in enumerate(texts):
            for part in _parts(text or ""):
                waiting.append((i, SPLIT.findall(part)))
                chars += len(part)
                if chars >= BLOCK_CHARS:
                    self._flush(waiting, done)
                    waiting, chars = [], 0
        self._flush(waiting, done)
        return [b"".join(parts) for parts in done]

    def _flush(self, waiting: list[tuple[int, list[str]]], done: list[list[bytes]]) -> None:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = list(set().union(*(pieces for _, pieces in waiting)).difference(self.known))
        self.known.update(zip(new, self.encode_pieces([p.encode("utf-8") for p in new])))
        for i, pieces in waiting:
            done[i].append(b"".join(map(self.known.__getitem__, pieces)))

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; a piece that is a token itself is not merged."""
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[i] = rank.to_bytes(4, "little")
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for quarter, rows in buckets.items():
            if 4 * quarter > LONG_PIECE:
                for i in rows:
                    out[i] = self._merge_long(pieces[i])
            else:
                self._merge_rows([pieces[i] for i in rows], 4 * quarter, rows, out)
        return out

    def _merge_rows(self, pieces: list[bytes], width: int, places: list[int], out: list[bytes]) -> None:
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        column = np.arange(width)
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[:, :width][column < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pairs.lookup(ids[:, :-1], ids[:, 1:])
        places = np.array(places)
        while len(places):
            at = ranks.argmin(axis=1)
            row = np.arange(len(places))
            best = ranks[row, at]
            over = best == NO_MERGE
            if over.any():
                for place, ended, n in zip(places[over], ids[over].astype("<u4"), lengths[over]):
                    out[place] = ended[:n].tobytes()
                ids, ranks, places, lengths = ids[~over], ranks[~over], places[~over], lengths[~over]
                at, best, row = at[~over], best[~over], np.arange(len(places))
                if not len(places):
                    break
            behind = column[:ranks.shape[1]] > at[:, None]
            ids = np.where(behind, ids[:, 1:], ids[:, :-1])
            ranks = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[row, at] = best
            lengths -= 1
            inner = at < ranks.shape[1]
            ranks[row[inner], at[inner]] = self.pairs.lookup(best[inner], ids[row[inner], at[inner] + 1])
            left = at > 0
            ranks[row[left], at[left] - 1] = self.pairs.lookup(ids[row[left], at[left] - 1], best[left])

    def _merge_long(self, piece: bytes) -> bytes:
        """As above for one very long piece, merging all places of the lowest rank in a round.

        That equals merging them one after the other unless a merge creates a
        pair of lower rank, which must go first; the round then ends there.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.lookup(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NO_MERGE:
                break
            at = np.flatnonzero(ranks == best)
            order = np.arange(len(at))
            starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, order, 0))
            at = at[(order - starts) % 2 == 0]
            merged = np.full(len(at), best)
            after = np.append(ids, [-1])[at + 2 - (at + 2 > len(ids))]
            after[at + 2 >= len(ids)] = -1
            before = np.where(at > 0, ids[at - 1], -1)
            before[1:][np.diff(at) == 2] = best
            first = (self.pairs.lookup(merged, after) < best) | (self.pairs.lookup(before, merged) < best)
            at = at[:first.argmax() + 1] if first.any() else at
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a sequence of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _parts(text: str) -> Iterator[str]:
    """The text in parts of about half a million characters, cut where the pattern always splits."""
    start = 0
    while start < len(text):
        cut = _BREAK.search(text, start + BLOCK_CHARS) if len(text) - start > BLOCK_CHARS else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The encoder of a rank file, built once per Python worker."""
    return ByteBpe(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of a text column as binary: little-endian unsigned 32-bit integers.

    ``path`` names the rank file on every executor. Null texts encode like
    empty ones, to no ids. Strings that look like special tokens are text.
    """

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(load(path).encode_texts(texts.tolist()), dtype=object)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """Bytes that the ids made by :func:`encode` stand for; null ids give null."""

    @F.pandas_udf("binary")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([None if r is None else load(path).decode(r) for r in rows], dtype=object)

    return texts(ids)


def round_trip(text: Column, path: str) -> Column:
    """``(n_tokens, ids_sha256, decoded_sha256)`` of a text column, to verify an encoding.

    The ids are encoded as by :func:`encode` and decoded again; digests are
    lower-case hex. Encoding and decoding share one Python step, so each worker
    holds the vocabulary once and no ids leave it. Null texts count as empty
    ones, and equal rows give equal results.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for start in range(0, len(texts), ROUND_TRIP_ROWS):
                for ids in load(path).encode_texts(texts.iloc[start:start + ROUND_TRIP_ROWS].tolist()):
                    decoded = hashlib.sha256(load(path).decode(ids)).hexdigest()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)
