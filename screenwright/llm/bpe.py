"""Byte-level BPE encoding and decoding with a given rank file; nothing is trained.

A text is cut into pieces by the split pattern. Pieces repeat a lot, so each
worker encodes a piece once and keeps its ids. New pieces are encoded together:
they are bucketed by length into padded matrices, and in every round each row
merges its leftmost pair of minimum rank. A merge removes one column from every
row, so the matrix shrinks round by round, and finished rows leave it.

Token ids are stored as little-endian unsigned 32-bit integers in one binary
value per text, the form in which training shards hold them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for text of ASCII characters only, where the standard library's faster engine can cut.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
NO_RANK = np.int32(2 ** 31 - 1)
MAX_CELLS = 1 << 20
LONG_PIECE = 512
#: Pieces kept from text to text, in bytes of letters and ids; the tables around them take about as much again per piece.
MAX_KEPT_BYTES = 4 << 20


class PairRanks:
    """Hash table from a pair of token ids to the id of their concatenation, looked up in bulk."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        left, right, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.shift = 64 - max(4, int(4 * len(pairs) + 1).bit_length())
        self.keys = np.full(1 << (64 - self.shift), -1, dtype=np.int64)
        self.ids = np.full(len(self.keys), NO_RANK, dtype=np.int32)
        key, slot = left << 32 | right, self._slot(left << 32 | right)
        while len(key):
            free = np.flatnonzero(self.keys[slot] == -1)
            taken, first = np.unique(slot[free], return_index=True)
            self.keys[taken], self.ids[taken] = key[free[first]], merged[free[first]]
            rest = np.ones(len(key), dtype=bool)
            rest[free[first]] = False
            key, merged, slot = key[rest], merged[rest], (slot[rest] + 1) % len(self.keys)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        mixed = key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(self.shift)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs, NO_RANK where a pair doesn't merge or an id is padding (-1)."""
        shape, left, right = left.shape, left.ravel().astype(np.int64), right.ravel().astype(np.int64)
        out = np.full(len(left), NO_RANK, dtype=np.int32)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        key = left[open_] << 32 | right[open_]
        slot = self._slot(key)
        while len(open_):
            there = self.keys[slot]
            hit = there == key
            out[open_[hit]] = self.ids[slot[hit]]
            go = ~hit & (there != -1)
            open_, key, slot = open_[go], key[go], (slot[go] + 1) % len(self.keys)
        return out.reshape(shape)


def merge_rows(rows: np.ndarray, pairs: PairRanks) -> list[bytes]:
    """Merge every row of byte ids (padded with -1) to the end; returns each row's packed token ids."""
    done = [b""] * len(rows)
    index, ranks = np.arange(len(rows)), pairs(rows[:, :-1], rows[:, 1:])
    while len(index):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(index), np.int64)
        best = ranks[np.arange(len(index)), at] if ranks.shape[1] else np.full(len(index), NO_RANK)
        go = best != NO_RANK
        final = rows[~go]
        packed, step = final.astype("<u4").tobytes(), 4 * final.shape[1]
        for k, (i, n) in enumerate(zip(index[~go].tolist(), (final >= 0).sum(axis=1).tolist())):
            done[i] = packed[k * step:k * step + 4 * n]
        index, rows, ranks, at, best = index[go], rows[go], ranks[go], at[go], best[go]
        if not len(index):
            break
        n, width = rows.shape
        line = np.arange(n)
        rows[line, at] = best
        keep = np.ones((n, width), dtype=bool)
        keep[line, at + 1] = False
        rows = rows[keep].reshape(n, width - 1)
        keep = np.ones((n, width - 1), dtype=bool)
        keep[line, at] = False
        ranks = ranks[keep].reshape(n, width - 2)
        before, after = np.flatnonzero(at > 0), np.flatnonzero(at < width - 2)
        ranks[before, at[before] - 1] = pairs(rows[before, at[before] - 1], rows[before, at[before]])
        ranks[after, at[after]] = pairs(rows[after, at[after]], rows[after, at[after] + 1])
    return done


def merge_long_row(row: np.ndarray, pairs: PairRanks) -> bytes:
    """Packed token ids of one long row of byte ids.

    The result is that of merging the leftmost pair of minimum rank again and
    again, but a round merges all places of that pair. If a merge makes a pair of
    lower rank, the round ends there, so that this pair is next.
    """
    ranks = pairs(row[:-1], row[1:])
    while len(ranks) and (best := ranks.min()) != NO_RANK:
        at = np.flatnonzero(ranks == best)
        begins = np.concatenate([[True], np.diff(at) != 1])
        at = at[(at - at[begins][np.cumsum(begins) - 1]) % 2 == 0]  # of places that overlap, every other one
        while True:
            merged = row.copy()
            merged[at] = best
            merged = np.delete(merged, at + 1)
            here = at - np.arange(len(at))
            left = pairs(merged[np.maximum(here - 1, 0)], np.where(here > 0, best, -1))
            right = pairs(np.full(len(at), best), np.where(at + 2 < len(row), row[np.minimum(at + 2, len(row) - 1)], -1))
            lower = np.flatnonzero(np.minimum(left, right) < best)
            if not len(lower) or lower[0] == len(at) - 1:
                break
            at = at[:lower[0] + 1]
        row, ranks = merged, np.delete(ranks, at)
        before, after = here[here > 0] - 1, here[here < len(row) - 1]
        ranks[before] = pairs(row[before], row[before + 1])
        ranks[after] = pairs(row[after], row[after + 1])
    return row.astype("<u4").tobytes()


class Encoder:
    """Encodes and decodes with the ranks of one rank file (lines of base64 token and rank)."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines()) if a}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            tokens[i] = token
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pairs = PairRanks(self.ranks)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.split_any = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall if pattern == SPLIT_PATTERN else self.split_any
        self.known: dict[str, bytes] = {}
        self.kept_bytes = 0

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not seen before, bucketed by the next power of two of their length."""
        buckets: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            self.kept_bytes += 5 * len(raw)
            if raw in self.ranks:
                self.known[piece] = self.ranks[raw].to_bytes(4, "little")
            elif len(raw) > LONG_PIECE:
                self.known[piece] = merge_long_row(self.byte_ids[np.frombuffer(raw, np.uint8)], self.pairs)
            else:
                buckets.setdefault(len(raw).bit_length(), []).append(piece)
        for bits, bucket in buckets.items():
            step = max(1, MAX_CELLS >> bits)
            for start in range(0, len(bucket), step):
                part = bucket[start:start + step]
                raws = [piece.encode() for piece in part]
                sizes = np.fromiter(map(len, raws), np.int64, len(raws))
                width = int(sizes.max())
                flat = np.frombuffer(b"".join([raw.ljust(width) for raw in raws]), np.uint8)
                rows = self.byte_ids[flat].reshape(len(raws), width)
                rows[np.arange(width) >= sizes[:, None]] = -1
                self.known.update(zip(part, merge_rows(rows, self.pairs)))

    def forget(self) -> None:
        """Give back the memory of the pieces kept so far."""
        self.known, self.kept_bytes = {}, 0

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text; texts are taken in groups so that new pieces meet in one matrix."""
        group: list[list[str]] = []
        size = 0
        for i, text in enumerate(texts):
            group.append((self.split_ascii if text.isascii() else self.split_any)(text))
            size += len(group[-1])
            if size > 100_000 or i == len(texts) - 1:
                if self.kept_bytes > MAX_KEPT_BYTES:
                    self.forget()
                self._learn(set().union(*group).difference(self.known))
                for pieces in group:
                    yield b"".join(map(self.known.__getitem__, pieces))
                group, size = [], 0

    def decode(self, ids: bytes) -> bytes:
        tokens = np.frombuffer(ids, "<u4")
        sizes = self.sizes[tokens]
        ends = np.cumsum(sizes)
        shift = np.repeat(self.starts[tokens] - ends + sizes, sizes)
        return self.letters[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes, pattern: str) -> Encoder:
    return Encoder(rank_file, pattern)


def codec(spark: SparkSession, rank_path: str, pattern: str = SPLIT_PATTERN):
    """Functions (encode, decode, both) on columns for the rank file at ``rank_path``.

    ``encode`` turns a text column into binary token ids and ``decode`` turns
    those back into the text's UTF-8 bytes. ``both`` gives a struct of the
    ``tokens`` and of what they ``decode`` to in one step, which takes one Python
    worker per core where two functions take two. A null text counts as empty,
    and an empty text has no tokens. No special tokens are recognised. A rank file
    is a few megabytes at most; the driver reads it and broadcasts it once.
    """
    with open(rank_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def encoded(batches: Iterator[pd.Series]) -> Iterator[tuple[Encoder, list[bytes]]]:
        own = _encoder(shared.value, pattern)
        for texts in batches:
            for i in range(0, len(texts), 500):  # in pieces, which take less memory at a time
                yield own, list(own.encode(texts.iloc[i:i + 500].fillna("").tolist()))
        own.forget()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, ids in encoded(batches):
            yield pd.Series(ids, dtype=object)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        own = _encoder(shared.value, pattern)
        return pd.Series([own.decode(x or b"") for x in ids], dtype=object)

    @F.pandas_udf("tokens binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for own, ids in encoded(batches):
            yield pd.DataFrame({"tokens": ids, "decoded": [own.decode(x) for x in ids]}, dtype=object)

    # Declared so, Spark evaluates an encoding once where its result is used several times.
    return encode.asNondeterministic(), decode, both.asNondeterministic()


def n_tokens(ids: Column) -> Column:
    """Number of tokens in a binary value of token ids."""
    return (F.octet_length(ids) / 4).cast("long")
