"""Benchmark decontamination: test items that stand in training documents.

The test items form an inverted index with BM25 weights. Every passage of every
document is a query against it, answered by block-max WAND: items come in
blocks, every term knows its largest weight per block, and a block or item whose
summed maxima miss the threshold is skipped. Block sums are taken for all
passages of a text at once, so most passages end there. Scores are shares
of an item's own best score, so one threshold suits short and long items. An
item that is found counts only if the passage holds enough of its question and
of its answer, word sequence by word sequence.
"""

from __future__ import annotations

import math
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 2
GRAM = 3
SLAB = 256
_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_PLAIN).split()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the distinct word sequences of ``part`` that the passage holds; 1 for an empty part."""
    n = min(GRAM, len(part))
    if not n:
        return 1.0
    grams = {tuple(part[i:i + n]) for i in range(len(part) - n + 1)}
    return len(grams & {tuple(passage[i:i + n]) for i in range(len(passage) - n + 1)}) / len(grams)


class Benchmark:
    """What scores depend on, taken over all items: rarity of every term, mean and largest length."""

    def __init__(self, items: list[tuple[int, str, str]]):
        found = [Counter(plain_words(f"{q} {a}")) for _, q, a in items]
        sizes = [sum(c.values()) for c in found]
        self.mean, self.longest = max(1.0, sum(sizes) / max(1, len(sizes))), max(sizes, default=1)
        spread = Counter(t for c in found for t in c)
        self.rarity = {t: math.log(1 + (len(found) - n + 0.5) / (n + 0.5)) for t, n in spread.items()}


class ItemIndex:
    """BM25 postings of test items (id, question, answer), and each term's largest weight per block of items."""

    def __init__(self, items: list[tuple[int, str, str]], whole: Benchmark, k1: float = 1.2, b: float = 0.75):
        self.items = [(i, plain_words(q), plain_words(a)) for i, q, a in items]
        counts = [Counter(q + a) for _, q, a in self.items]
        sizes = [sum(c.values()) for c in counts]
        rarity, mean = whole.rarity, whole.mean
        lists: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for i, (count, size) in enumerate(zip(counts, sizes)):
            weights = {t: rarity[t] * n * (k1 + 1) / (n + k1 * (1 - b + b * size / mean)) for t, n in count.items()}
            best = sum(weights.values())
            for t, w in weights.items():
                lists[t].append((i, w / best))
        self.terms = {t: k for k, t in enumerate(lists, 1)}  # 0 stands for words that no item has
        self.holders = [[], *([i for i, _ in p] for p in lists.values())]
        self.weights = [[], *([w for _, w in p] for p in lists.values())]
        self.most = np.array([max(w, default=0.0) for w in self.weights])
        maxima = [defaultdict(float) for _ in self.holders]
        for highest, holders, weights in zip(maxima, self.holders, self.weights):
            for i, w in zip(holders, weights):
                highest[i // BLOCK] = max(highest[i // BLOCK], w)
        self.n_blocks = len(self.items) // BLOCK + 1
        self.lengths = np.array([len(m) for m in maxima])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        self.blocks = np.array([k for m in maxima for k in m], dtype=np.int64)
        self.block_most = np.array([w for m in maxima for w in m.values()])
        self.window = 2 * whole.longest

    def search(self, terms: list[int], bounds: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items whose score for the distinct ``terms`` is ``least`` or more; ``bounds`` are the block sums."""
        found, cursors = [], [[self.holders[t][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, -1
            for k, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                break
            item = cursors[pivot][0]
            if bounds[item // BLOCK] < least:
                following = (item // BLOCK + 1) * BLOCK
            else:
                following, score = item + 1, 0.0
                for _, at, t in cursors:
                    at = bisect_left(self.holders[t], item, at)
                    if at < len(self.holders[t]) and self.holders[t][at] == item:
                        score += self.weights[t][at]
                if score >= least:
                    found.append((item, round(score, 9)))
            for c in cursors:
                if c[0] < following:
                    c[1] = bisect_left(self.holders[c[2]], following, c[1])
                    c[0] = self.holders[c[2]][c[1]] if c[1] < len(self.holders[c[2]]) else -1
            cursors = [c for c in cursors if c[0] >= 0]
        return found

    def _passages(self, terms: np.ndarray, least: float):
        """Passages that may hold an item: (start, distinct terms, block sums).

        Passages are two windows long and start at every window, so one of them
        holds any item as a whole.
        """
        step = self.window // 2
        for slab in range(0, len(terms), step * SLAB):
            part = terms[slab:slab + step * (SLAB + 1)]
            at = np.flatnonzero(part)
            width, own = len(self.most), at // step
            keys = np.unique(np.concatenate([own * width + part[at], (own - 1) * width + part[at]]))
            keys = keys[(keys >= 0) & (keys < SLAB * width)]
            passage, term = np.divmod(keys, width)
            n = self.lengths[term]
            entry = np.repeat(self.firsts[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
            sums = np.bincount(np.repeat(passage, n) * self.n_blocks + self.blocks[entry], self.block_most[entry],
                               minlength=SLAB * self.n_blocks).reshape(-1, self.n_blocks)
            for i in np.flatnonzero(sums.max(axis=1) >= least):
                yield slab + i * step, term[passage == i].tolist(), sums[i]

    def leaks(self, text: str | None, least: float, min_question: float, min_answer: float) -> list[dict]:
        """The items that stand in a text, each with its best passage's score and overlaps."""
        words = plain_words(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(0)), np.int64, len(words))
        best: dict[int, dict] = {}
        for start, distinct, bounds in self._passages(terms, least):
            for item, score in self.search(distinct, bounds, least):
                name, question, answer = self.items[item]
                passage = words[start:start + self.window]
                asked, answered = overlap(question, passage), overlap(answer, passage)
                if asked >= min_question and answered >= min_answer and score > best.get(item, {"score": 0})["score"]:
                    best[item] = {"item_id": name, "score": score, "question": asked, "answer": answered}
        return [best[i] for i in sorted(best)]


def _search(shared, *limits: float):
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.leaks(t, *limits) for t in texts], dtype=object)
    return search


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", least: float = 0.5, min_question: float = 0.5,
               min_answer: float = 0.5, items_per_index: int = 20_000) -> DataFrame:
    """Add ``leaks`` to every row: the test items (``item_id``, ``question``, ``answer``) that its text contains.

    An array of ``item_id``, ``score`` and the found shares of ``question`` and
    ``answer``; empty for a null or empty text. Null questions and answers count
    as empty, items without words are left out, and repeated items are each reported.

    The benchmark is gathered on the driver and broadcast: it is a text of a few
    megabytes, whatever the size of the corpus. An index holds ``items_per_index``
    items at most; a larger benchmark gets several, and every document asks them
    all. Scores rest on the whole benchmark and don't depend on that number.
    """
    wanted = items.select("item_id", F.coalesce("question", F.lit("")).alias("q"), F.coalesce("answer", F.lit("")).alias("a"))
    rows = sorted((r for r in map(tuple, wanted.collect()) if plain_words(f"{r[1]} {r[2]}")), key=repr)
    whole = Benchmark(rows)
    kind = "array<struct<item_id:long,score:double,question:double,answer:double>>"
    found = [F.array().cast(kind)]
    for start in range(0, max(1, len(rows)), items_per_index):
        own = ItemIndex(rows[start:start + items_per_index], whole)
        search = _search(docs.sparkSession.sparkContext.broadcast(own), least, min_question, min_answer)
        found.append(F.pandas_udf(search, kind)(text))
    return docs.withColumn("leaks", F.concat(*found))
