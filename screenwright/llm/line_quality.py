"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How likely each is depends on the make-up of the line
and of its neighbours, and on the label of the line before. The forward-backward
algorithm gives every line's probability of being good, and their mean, weighted
by line length, is the document's quality.

Only documents carry labels when learning, so a line starts with its document's
label, and the chain learns how strongly lines of one kind keep together.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.session import job_folder

# Kinds of bytes that are counted per line; bytes of other letters than a-z and A-Z are one kind.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".?", b",;:", b"!", b"|",
         b"#*$%&<>", b"\"'()-/", b"@[\\]^_`{}~+="]
N_OWN = len(KINDS) + 7
PREFERRED_CELLS = 2_000_000


@lru_cache(maxsize=1)
def _kind_table() -> np.ndarray:
    table = np.full(256, len(KINDS), dtype=np.intp)
    for i, kind in enumerate(KINDS):
        table[np.frombuffer(kind, np.uint8)] = i
    return table


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of a text (own, those of the line before and after) and the lines' lengths in bytes.

    A null text is one empty line.
    """
    raw = np.frombuffer((text or "").encode() + b"\n", np.uint8)
    ends = np.flatnonzero(raw == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    sizes = ends - starts
    line = np.repeat(np.arange(len(ends)), sizes + 1)
    kinds = np.bincount(line * (len(KINDS) + 1) + _kind_table()[raw], minlength=len(ends) * (len(KINDS) + 1))
    kinds = kinds.reshape(len(ends), -1)
    kinds[:, -1] -= 1  # the line break itself
    some = np.maximum(sizes, 1)[:, None]
    blanks = kinds[:, 3]
    last = raw[np.maximum(ends - 1, 0)]
    own = np.empty((len(ends), N_OWN))
    own[:, :len(KINDS) + 1] = np.sqrt(kinds / some)
    own[:, len(KINDS) + 1] = sizes == 0
    own[:, len(KINDS) + 2] = np.log1p(sizes) / 5
    own[:, len(KINDS) + 3] = np.minimum(sizes / (blanks + 1), 40) / 10  # mean length of a word
    own[:, len(KINDS) + 4] = (last == 46) | (last == 63) | (last == 33)  # . ? !
    own[:, len(KINDS) + 5] = blanks < 3
    lines = [line.split() for line in (text or "").split("\n")]
    own[:, len(KINDS) + 6] = [1 - len(set(words)) / len(words) if words else 0 for words in lines]  # repeated words
    around = np.zeros((len(ends), 3 * N_OWN + 1))
    around[:, :N_OWN] = own
    around[1:, N_OWN:2 * N_OWN] = own[:-1]
    around[:-1, 2 * N_OWN:-1] = own[1:]
    around[:, -1] = 1
    return around, sizes


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over padded chains sorted by falling length.

    ``scores`` is (chains, positions, 2) and ``steps`` (2, 2) from label to label.
    Returns the label probabilities and the expected numbers of label pairs.
    """
    chains, width, _ = scores.shape
    forward, backward = scores.copy(), np.zeros_like(scores)
    alive = (lengths[None, :] > np.arange(width)[:, None]).sum(axis=1)
    for t in range(1, width):
        n = alive[t]
        forward[:n, t] += np.logaddexp(forward[:n, t - 1, :1] + steps[0], forward[:n, t - 1, 1:] + steps[1])
    for t in range(width - 2, -1, -1):
        n = alive[t + 1]
        after = scores[:n, t + 1] + backward[:n, t + 1]
        backward[:n, t] = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
    last = forward[np.arange(chains), lengths - 1]
    total = np.logaddexp(last[:, 0], last[:, 1])
    inside = (np.arange(width) < lengths[:, None])[..., None]
    labels = np.exp(np.where(inside, forward + backward - total[:, None, None], -np.inf))
    pairs = forward[:, :-1, :, None] + steps + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
    return labels, np.exp(np.where(inside[:, 1:, :, None], pairs, -np.inf)).sum(axis=(0, 1))


def _padded(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(f) for f in features])
    out = np.zeros((len(features), lengths.max(), features[0].shape[1]))
    for row, f in zip(out, features):
        row[:len(f)] = f
    return out, lengths


class LineField:
    """A chain over lines with label 0 (bad) or 1 (good)."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    @classmethod
    def fit(cls, texts: list[str], labels: list[int], rounds: int = 200, rate: float = 0.1, decay: float = 1e-4,
            max_lines: int = 64) -> LineField:
        """Maximise the likelihood of the line labels by gradient steps; long texts are cut into chains of ``max_lines``."""
        chains = []
        for text, label in zip(texts, labels):
            features, _ = line_features(text)
            chains += [(features[i:i + max_lines], label) for i in range(0, len(features), max_lines)]
        chains.sort(key=lambda c: -len(c[0]))
        x, lengths = np.concatenate([f for f, _ in chains]), np.array([len(f) for f, _ in chains])
        y = np.array([label for _, label in chains])
        inside = np.arange(lengths[0]) < lengths[:, None]
        truth = np.eye(2)[np.repeat(y, lengths)]
        pairs = np.diag(np.bincount(y, lengths - 1, 2))
        n = lengths.sum()
        weights, steps, scores = np.zeros((x.shape[1], 2)), np.zeros((2, 2)), np.zeros((*inside.shape, 2))
        state = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, steps)]
        for i in range(1, rounds + 1):
            scores[inside] = x @ weights
            found, found_pairs = marginals(scores, lengths, steps)
            slopes = (x.T @ (truth - found[inside]) / n - decay * weights,
                      (pairs - found_pairs) / n - decay * steps)
            for p, slope, (mean, square) in zip((weights, steps), slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                p += rate * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.999 ** i)) + 1e-8)
        return cls(weights, steps)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Length-weighted mean probability of good lines in each text; an empty text is judged as one empty line."""
        out = np.zeros(len(texts))
        found = [line_features(t) for t in texts]
        order = sorted(range(len(texts)), key=lambda i: -len(found[i][1]))
        while order:
            take = max(1, PREFERRED_CELLS // (len(found[order[0]][1]) * (3 * N_OWN + 1)))
            part, order = order[:take], order[take:]
            x, lengths = _padded([found[i][0] for i in part])
            good = marginals(x @ self.weights, lengths, self.steps)[0][..., 1]
            for i, row in zip(part, good):
                sizes = found[i][1]
                out[i] = np.average(row[:len(sizes)], weights=sizes if sizes.any() else None)
        return np.clip(out, 0, 1)


def learn_line_field(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", max_docs: int = 4000,
                     max_chars: int = 20_000) -> LineField | None:
    """Fit a field on a bounded sample of labelled documents; ``labels`` has ``key`` and ``label``.

    Of each label, the ``max_docs`` / 2 distinct texts with the lowest hash are
    taken, each up to ``max_chars`` characters. Only hashes meet the labels, so no
    texts are shuffled. Rows without text or with a label other than 0 and 1
    teach nothing; None if a label has no text at all.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("h")).where(F.length("text") > 0)
    known = labels.select(F.col(key).alias("key"), F.col("label").cast("int").alias("label")).where(F.col("label").isin(0, 1))
    hashes = texts.select("key", "h").join(known, "key").groupBy("label", "h").agg(F.min("key").alias("key"))
    picked = [hashes.where(F.col("label") == k).orderBy("h").limit(max_docs // 2) for k in (0, 1)]
    folder = job_folder(docs.sparkSession, "quality-sample")
    picked[0].unionAll(picked[1]).write.parquet(folder)
    rows = texts.join(docs.sparkSession.read.parquet(folder), ["key", "h"]).groupBy("label", "h").agg(
        F.min(F.substring("text", 1, max_chars)).alias("text")).collect()
    rows.sort(key=lambda r: (r.h, r.label))
    if len({r.label for r in rows}) < 2:
        return None
    return LineField.fit([r.text for r in rows], [r.label for r in rows])


def quality_of(spark: SparkSession, field: LineField | None):
    """A function from a text column to its quality, 0 to 1; 0.5 for every text without a field."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        if shared.value is None:
            return pd.Series(0.5, index=texts.index)
        parts = [shared.value.scores(texts.iloc[i:i + 500].tolist()) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return quality
