"""Scoring of texts with a log-bilinear language model.

The model predicts a token from the one before it: the score of a pair is the
product of two small vectors plus a bias. Its vocabulary holds every token with
a fixed count in the training corpus, so it grows with the corpus. The most
frequent tokens are classes of their own, and the others are grouped into
classes of similar frequency. A softmax over the classes times one over the
members of the token's class makes a score a normalised probability, without
ever summing over the whole vocabulary. Tokens below the count are one more
class, and share its probability by their counts.

Noise-contrastive estimation fits the vectors to the counts of token pairs in
the whole training corpus, which Spark sums. First the classes are fitted to
each other; then every grouped token gets vectors of its own, as context and as
target, from its pairs with the classes. Tokens are independent there, so Spark
deals them out.

Tokens are words in A-Z lower case, cut at ASCII white space, and one end per text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.session import job_folder

END = b""  # no word is empty
NOISE = 10  # noise tokens for each real one


def parts(texts: pd.Series, size: int = 250) -> Iterator[pd.Series]:
    """A batch in smaller pieces, so that what is computed from it takes less memory at a time."""
    return (texts.iloc[i:i + size] for i in range(0, len(texts), size))


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), END]


@dataclass
class LogBilinearModel:
    """Vectors of contexts and targets, and a bias per target; the last entry stands for all rare tokens."""

    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    def log_probabilities(self) -> np.ndarray:
        """Natural log-probability of every target (column) after every context (row)."""
        scores = self.context @ self.target.T + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def fit_pairs(pairs: np.ndarray, dimensions: int = 16, noise: int = NOISE, steps: int = 150,
              rate: float = 0.05, seed: int = 1) -> LogBilinearModel:
    """Fit to a matrix of pair counts by noise-contrastive estimation.

    The noise is the distribution of single tokens. With all pair counts at hand
    its expectation is a matrix product, so no noise has to be drawn.
    """
    rng, size = np.random.default_rng(seed), len(pairs)
    total = max(1.0, pairs.sum())
    share = ((pairs.sum(axis=0) + 1) / (total + size)).astype(np.float32)
    seen, drawn = (pairs / total).astype(np.float32), (pairs.sum(axis=1, keepdims=True) / total * share * noise).astype(np.float32)
    offset = np.log(noise * share)
    parts = [rng.normal(0, 0.1, (size, dimensions)).astype(np.float32) for _ in range(2)] + [np.log(share)]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        context, target, bias = parts
        real = 1 / (1 + np.exp(np.clip(offset - (context @ target.T + bias), -30, 30)))
        slope = seen * (1 - real) - drawn * real
        for i, g in enumerate((slope @ target, slope.T @ context, slope.sum(axis=0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            parts[i] = parts[i] + rate * (first[i] / (1 - 0.9 ** step)) / (
                np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-9)
    return LogBilinearModel(*parts)


def _count_tokens(batches):
    for batch in batches:
        for texts in parts(batch["text"], 2000):
            counts = Counter()
            for text in texts:
                counts.update(tokens(text))
            yield pd.DataFrame({"token": list(counts), "c": list(counts.values())})


@dataclass
class Vocabulary:
    """Tokens by falling count: ``alone`` are classes of their own, those up to ``size`` are grouped, others are rare."""

    ids: dict[bytes, int]
    alone: int
    size: int

    def __post_init__(self):
        grouped = self.size - self.alone
        self.width = max(1, int(np.ceil(np.sqrt(grouped))))
        self.classes = self.alone + -(-grouped // self.width) + 1
        at = np.arange(len(self.ids) + 1)
        # the last element is that of unknown tokens, whose id is -1
        self.class_of = np.where(at < self.alone, at, self.alone + (at - self.alone) // self.width)
        self.class_of[self.size:] = self.classes - 1

    def lines(self, words: list[list[bytes]]) -> np.ndarray:
        """Ids of the tokens of several texts, one after the other."""
        return np.fromiter((self.ids.get(t, -1) for t in chain.from_iterable(words)), np.int64)


def _count_pairs(shared, at_once: int = 1_500_000):
    """Counts of pairs as cells of a table with two columns per class: the class after a token and that before it.

    Its rows are the grouped tokens and then the classes, which need the first column only.
    """
    def run(batches):
        v = shared.value
        end, grouped, held, size = v.ids.get(END, -1), v.size - v.alone, [], 0

        def sums():
            cells, counts = np.unique(np.concatenate(held), return_counts=True)
            return pd.DataFrame({"row": cells // (2 * v.classes), "cell": cells % (2 * v.classes), "c": counts})

        for batch in batches:
            for texts in parts(batch["text"]):
                # every text ends with an end, which is also the context of the next one's first token
                after = v.lines([tokens(t) for t in texts])
                before = np.concatenate([[end], after[:-1]])
                first, second = v.class_of[before], v.class_of[after]
                held.append((grouped + first) * 2 * v.classes + second)
                own = (before >= v.alone) & (before < v.size)
                held.append((before[own] - v.alone) * 2 * v.classes + second[own])
                own = (after >= v.alone) & (after < v.size)
                held.append((after[own] - v.alone) * 2 * v.classes + v.classes + first[own])
                size += sum(map(len, held[-3:]))
                if size >= at_once:
                    yield sums()
                    held, size = [], 0
        if held:
            yield sums()
    return run


def fit_rows(seen: np.ndarray, drawn: np.ndarray, offset: np.ndarray, fixed: np.ndarray, curvature: np.ndarray,
             prior: float = 5.0, steps: int = 12) -> np.ndarray:
    """One vector per row of pair counts, by noise-contrastive estimation against ``fixed`` vectors.

    ``drawn`` is the expected noise, ``offset`` the log-odds of a real pair
    where the vector is zero. ``prior`` draws vectors of tokens with few pairs to zero.
    """
    found = np.zeros((len(seen), fixed.shape[1]), dtype=np.float32)
    inverse = np.linalg.inv(curvature + prior * np.eye(fixed.shape[1])).astype(np.float32)
    for _ in range(steps):
        real = 1 / (1 + np.exp(-np.clip(offset + found @ fixed.T, -30, 30)))
        slope = (seen - (seen + drawn) * real) @ fixed - prior * found
        found += 0.5 * np.einsum("nij,nj->ni", inverse, slope)
    return found


def _with_one(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.ones((len(vectors), 1), dtype=np.float32)])


def _fit_tokens(shared):
    """Vectors of a block of grouped tokens: as context, and as target within the class (with a bias)."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        model, pairs, class_of = shared.value
        size = len(pairs)
        rows, at = np.unique(block["row"].to_numpy(), return_inverse=True)
        seen = np.zeros((len(rows), 2 * size), dtype=np.float32)
        seen[at, block["cell"].to_numpy()] = block["c"].to_numpy()
        after, before, own = seen[:, :size], seen[:, size:], class_of[rows]

        share = ((pairs.sum(axis=0) + 1) / (pairs.sum() + size)).astype(np.float32)
        drawn = NOISE * after.sum(axis=1, keepdims=True) * share
        offset = model.context[own] @ model.target.T + model.bias - np.log(NOISE * share)
        bend = (model.target.T * share) @ model.target * NOISE / (NOISE + 1)
        context = model.context[own] + fit_rows(after, drawn, offset, model.target,
                                                after.sum(axis=1)[:, None, None] * bend)

        fixed, held = _with_one(model.context), pairs[:, own].T
        part = before.sum(axis=1, keepdims=True) / np.maximum(1, held.sum(axis=1, keepdims=True))
        drawn = (NOISE * part * held).astype(np.float32)
        bend = np.stack([(fixed.T * row) @ fixed for row in drawn]) / (NOISE + 1)
        target = fit_rows(before, drawn, np.float32(-np.log(NOISE)), fixed, bend)
        target[:, -1] += np.log(np.maximum(part[:, 0], 1e-12))
        both = np.hstack([context, target]).astype(np.float32)
        return pd.DataFrame({"row": rows, "vectors": [x.tobytes() for x in both]})
    return run


@dataclass
class ClassedModel:
    """A model of classes, and vectors of the tokens: ``context`` (the last for rare ones), ``target`` within the class."""

    vocabulary: Vocabulary
    classes: LogBilinearModel
    context: np.ndarray
    target: np.ndarray

    def __post_init__(self):
        """Log of every context's sum over the classes."""
        self.norm = np.concatenate([self._log_sum(self.context[i:i + 4096] @ self.classes.target.T + self.classes.bias)
                                    for i in range(0, len(self.context), 4096)])

    @staticmethod
    def _log_sum(scores: np.ndarray) -> np.ndarray:
        most = scores.max(axis=1)
        return most + np.log(np.exp(scores - most[:, None]).sum(axis=1))

    def log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token after the one before it; of a rare token, that of all rare ones."""
        v = self.vocabulary
        rows = np.where((before >= 0) & (before < v.size), before, v.size)
        entry = v.class_of[after]
        logs = np.einsum("ij,ij->i", self.context[rows], self.classes.target[entry]) + self.classes.bias[entry] - self.norm[rows]
        grouped = np.flatnonzero((after >= v.alone) & (after < v.size))
        grouped = grouped[np.argsort(entry[grouped], kind="stable")]
        cuts = np.flatnonzero(np.diff(entry[grouped])) + 1
        for at in np.split(grouped, cuts) if len(grouped) else []:
            start = (entry[at[0]] - v.alone) * v.width
            members = self.target[start:start + v.width]
            scores = self.context[rows[at]] @ members[:, :-1].T + members[:, -1]
            logs[at] += scores[np.arange(len(at)), after[at] - v.alone - start] - self._log_sum(scores)
        return logs


def fit_corpus(learn: DataFrame, vocabulary: Vocabulary, block: int = 64) -> ClassedModel:
    """Fit the model to the pairs of all texts in ``learn``."""
    spark, v = learn.sparkSession, vocabulary
    grouped, folder = v.size - v.alone, job_folder(learn.sparkSession, "token-pairs")
    # a block takes tokens from all frequencies, so that blocks are alike in size
    blocks = -(-(grouped + v.classes) // block)
    (learn.mapInPandas(_count_pairs(spark.sparkContext.broadcast(v)), "row long, cell long, c long")
     .withColumn("block", F.col("row") % blocks).repartition("block")
     .groupBy("block", "row", "cell").agg(F.sum("c").alias("c")).write.parquet(folder))
    counted = spark.read.schema("block long, row long, cell long, c long").parquet(folder)
    pairs = np.zeros((v.classes, v.classes))
    top = counted.where(F.col("row") >= grouped).select("row", "cell", "c").toArrow()
    pairs[top["row"].to_numpy() - grouped, top["cell"].to_numpy()] = top["c"].to_numpy()
    model = fit_pairs(pairs)

    own = v.class_of[v.alone:v.size]
    context = model.context[np.concatenate([v.class_of[:v.size], [v.classes - 1]])]
    target = np.zeros((grouped, model.context.shape[1] + 1), dtype=np.float32)
    if grouped:
        shared = spark.sparkContext.broadcast((model, pairs.astype(np.float32), own))
        found = (counted.where(F.col("row") < grouped).groupBy("block")
                 .applyInPandas(_fit_tokens(shared), "row long, vectors binary").toArrow())
        vectors = np.frombuffer(b"".join(found["vectors"].to_pylist()), np.float32).reshape(found.num_rows, -1)
        rows, cut = found["row"].to_numpy(), context.shape[1]
        context[v.alone + rows], target[rows] = vectors[:, :cut], vectors[:, cut:]
    return ClassedModel(v, model, context, target)


def _score_frequent(shared):
    """Sums over each text's frequent tokens, and its other tokens with their numbers of occurrence."""
    def score(texts: pd.Series) -> pd.DataFrame:
        model, logs = shared.value
        v = model.vocabulary
        words = [tokens(t) for t in texts]
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        line = v.lines(words)
        known, inside = line >= 0, line >= v.size
        base = np.where(known, logs[line], 0.0)
        # every text ends with an end, which is also the context of the next one's first token
        found = model.log_probabilities(np.concatenate([[v.ids.get(END, -1)], line[:-1]]), line) / np.log(10)
        sums = {"n_tokens": sizes}
        for name, values in (("n_known", known.astype(np.int64)), ("base", base), ("model", found.astype(np.float64)),
                             ("inside", np.where(inside, base, 0.0)), ("n_inside", inside.astype(np.int64))):
            sums[name] = np.add.reduceat(values, starts)
        left = [Counter(w[i] for i in np.flatnonzero(~known[s:s + len(w)])) for w, s in zip(words, starts)]
        return pd.DataFrame(sums | {"left": [[{"token": t, "n": n} for t, n in x.items()] for x in left]})

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for part in parts(texts):
                yield score(part)
    return run


def score_texts(docs: DataFrame, training: Column, text: str = "text", vocabulary: int = 1000,
                frequent_share: float = 2e-5, least_count: int = 50) -> DataFrame:
    """Score every row: a struct ``lm`` of ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Comes with the row's other columns; the text itself is not copied.

    The model learns from the rows where ``training`` holds. ``base_score`` is
    the log10 probability by single-token counts with one added to each, and
    ``score`` that of the model. A null or empty text has one token, its end.
    Repeated rows are scored alike; without training rows all tokens are unknown.

    The model knows every token that the training rows hold ``least_count`` times,
    and the ``vocabulary`` most frequent ones in any case, each as a class of its own.

    These tokens and those with at least ``frequent_share`` of all training tokens
    are looked up in a broadcast table. The others are joined with their counts;
    none of them can fill a task.
    """
    spark = docs.sparkSession
    learn = docs.where(training).select(F.col(text).alias("text"))
    folder = job_folder(spark, "token-counts")
    (learn.mapInPandas(_count_tokens, "token binary, c long").groupBy("token").agg(F.sum("c").alias("c"))
     .write.parquet(folder))
    counts = spark.read.parquet(folder)
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    limit = max(1.0, min(least_count, total * frequent_share))
    frequent = sorted(counts.where(F.col("c") >= limit).collect(),
                      key=lambda r: (-r.c, bytes(r.token)))
    ids = {bytes(r.token): i for i, r in enumerate(frequent)}
    alone = min(vocabulary, len(ids))
    size = max(alone, sum(r.c >= least_count for r in frequent))
    model = fit_corpus(learn, Vocabulary(ids, alone, size))
    logs = np.log10([*(r.c + 1 for r in frequent), 1])
    shared = spark.sparkContext.broadcast((model, logs))

    # all tokens outside the vocabulary share its last entry by count, with one added to each and one unseen
    outside = total - sum(r.c for r in frequent[:size]) + distinct - size + 1
    score = F.pandas_udf(_score_frequent(shared), "n_tokens long, n_known long, base double, model double, "
                         "inside double, n_inside long, left array<struct<token:binary,n:long>>")
    columns = [c for c in docs.columns if c != "lm"]
    folder = job_folder(spark, "token-scores")
    (docs.select(F.struct(*[F.col(f"`{c}`") for c in columns if c != text]).alias("row"),
                 score(text).alias("s"), F.monotonically_increasing_id().alias("line")).write.parquet(folder))
    scored = spark.read.parquet(folder)
    left = scored.select("line", F.explode("s.left").alias("t")).select("line", "t.token", "t.n")
    seen = counts.where(F.col("c") < limit)
    sums = left.join(seen, "token").groupBy("line").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("logs"))
    s, n, tail = F.col("s"), F.coalesce("n", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    n_outside = s["n_tokens"] - s["n_known"] + s["n_inside"]
    lm = F.struct(
        s["n_tokens"].alias("n_tokens"), (s["n_known"] + n).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (s["base"] + tail - s["n_tokens"] * float(np.log10(total + distinct + 1))).alias("base_score"),
        (s["model"] + s["inside"] + tail - n_outside * float(np.log10(outside))).alias("score"))
    return scored.join(sums, "line", "left").select("row.*", lm.alias("lm"))
