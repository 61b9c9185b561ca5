"""Phrases whose words stand together more often than their parts would suggest.

Every position of a text starts one window of up to four words. Windows are
sorted and built into weighted acyclic automata: reading a phrase along the arcs
gives its count, and states with equal continuations are one state, so common
endings are stored once. Each shard writes one automaton per prefix range, and a
range's automata are united by adding their weights. Counts of a phrase's parts
are then read from an automaton of all frequent phrases.

Words travel as 64-bit labels. A frequent phrase has frequent words only, so rare
words end a window. Which words are frequent is told by a bitmap of fixed size,
which may let rare words pass but never stops a frequent one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.session import job_folder

MAX_WORDS = 4
FILTER_BITS = 27
WINDOWS_PER_SHARD = 1_000_000
KEY = f"S{8 * MAX_WORDS}"
_MARKS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")


def piece_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case; a full stop stands wherever a piece ends."""
    return (text or "").encode().lower().translate(_MARKS).replace(b".", b" . ").split()


def word_label(lang: str, word: bytes) -> int:
    """64-bit label of a word in its language, never 0."""
    return xxhash.xxh3_64_intdigest(lang.encode() + b"\0" + word) or 1


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, Counter] = {}

    def rows() -> pd.DataFrame:
        found = [(lang, w.decode(), word_label(lang, w), n) for lang, c in counts.items() for w, n in c.items() if w != b"."]
        frame = pd.DataFrame(found, columns=["lang", "word", "label", "n"])
        frame["label"] = frame["label"].astype(np.uint64).astype(np.int64)
        counts.clear()
        return frame

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.setdefault(lang, Counter()).update(piece_words(text))
        if sum(map(len, counts.values())) > 300_000:
            yield rows()
    yield rows()


class _Labels(dict):
    """Labels of one language's words, 0 for full stops and for words that the bitmap calls rare."""

    def __init__(self, lang: str, frequent: np.ndarray):
        super().__init__({b".": 0})
        self.lang, self.frequent = lang, frequent

    def __missing__(self, word: bytes) -> int:
        label = word_label(self.lang, word)
        bit = label & (1 << FILTER_BITS) - 1
        self[word] = label = label if self.frequent[bit >> 3] >> (bit & 7) & 1 else 0
        return label


def _shards(batches: Iterator[pd.DataFrame], frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct windows and their counts, for every million words or so."""
    known: dict[str, _Labels] = {}
    held, size = [], 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            words = piece_words(text)
            labels = known.setdefault(lang, _Labels(lang, frequent)).__getitem__
            held += [np.fromiter(map(labels, words), np.uint64, len(words)), np.zeros(MAX_WORDS - 1, np.uint64)]
            size += len(words)
            if size > WINDOWS_PER_SHARD:
                yield _windows(np.concatenate(held))
                held, size = [], 0
        if sum(map(len, known.values())) > 500_000:
            known.clear()
    if held:
        yield _windows(np.concatenate(held))


def _windows(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(labels)
    rows = np.lib.stride_tricks.sliding_window_view(labels, MAX_WORDS)[starts]
    for k in range(1, MAX_WORDS):
        rows[:, k] *= rows[:, k - 1] != 0
    return _summed(_keys(rows), None)


def _keys(rows: np.ndarray) -> np.ndarray:
    """Rows of labels as byte strings of equal order."""
    return np.ascontiguousarray(rows, dtype=">u8").view(KEY).ravel()


def _pairs(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.stack([states.astype(np.uint64), labels], axis=1).astype(">u8").view("S16").ravel()


def _rows(keys: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(keys).view(">u8").reshape(-1, MAX_WORDS).astype(np.uint64)


def _summed(keys: np.ndarray, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts (1 each by default)."""
    order = np.lexsort(_rows(keys).T[::-1])
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def phrase_counts(keys: np.ndarray, counts: np.ndarray, whole: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """Per phrase length: index of the first key of each distinct phrase, its count, and the phrase of every key (or -1).

    A phrase has the counts of all windows that begin with it, or with ``whole``
    that of the window which it fills.
    """
    rows = _rows(keys)
    lengths = (rows != 0).sum(axis=1)
    change = np.zeros(len(rows), dtype=bool)
    change[:1] = True
    for k in range(MAX_WORDS):
        change[1:] |= rows[1:, k] != rows[:-1, k]
        has = rows[:, k] != 0
        first = np.flatnonzero(change)
        added = np.where(lengths == k + 1, counts, 0) if whole else counts
        total = np.add.reduceat(added, first) if len(first) else added
        own = np.cumsum(change) - 1
        keep = has[first]
        number = np.cumsum(keep) - 1
        yield first[keep], total[keep], np.where(has, number[own] if len(own) else own, -1)


class CountAutomaton:
    """Acyclic automaton whose arcs carry a word's label and the count of the phrase read so far.

    ``starts`` gives the first arc of each state, and the last state is the
    initial one. State 0 has no arcs.
    """

    def __init__(self, labels: np.ndarray, weights: np.ndarray, targets: np.ndarray, starts: np.ndarray):
        self.labels, self.weights, self.targets, self.starts = labels, weights, targets, starts

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, whole: bool = False) -> CountAutomaton:
        """From sorted distinct windows: longest phrases first, states with equal arcs made one."""
        levels, rows = list(phrase_counts(keys, counts, whole)), _rows(keys)
        labels, weights, targets, sizes, n_states = [], [], [], [np.zeros(1, np.int64)], 1
        state = np.zeros(len(levels[-1][0]), np.int64)  # state behind every phrase of the current length
        for k in range(MAX_WORDS - 1, -1, -1):
            first, total, _ = levels[k]
            label = rows[first, k]
            parent = levels[k - 1][2][first] if k else np.zeros(len(first), np.int64)
            begin = np.flatnonzero(np.concatenate([[True], parent[1:] != parent[:-1]])) if len(first) else first
            arcs = np.diff(np.append(begin, len(first)))
            signs = []
            for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
                mix = (label ^ total.astype(np.uint64) * np.uint64(factor)) * np.uint64(factor | 1)
                mix = (mix ^ mix >> np.uint64(31) ^ state.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
                signs.append(np.add.reduceat(mix ^ mix >> np.uint64(29), begin) if len(begin) else mix)
            order = np.argsort(signs[0], kind="stable")
            new = np.ones(len(order), dtype=bool)
            new[1:] = np.any([s[order][1:] != s[order][:-1] for s in signs], axis=0)
            chosen = order[new]
            number = np.empty(len(order), np.int64)
            number[order] = n_states + np.cumsum(new) - 1
            size = arcs[chosen]
            take = np.repeat(begin[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
            labels.append(label[take])
            weights.append(total[take])
            targets.append(state[take])
            sizes.append(size)
            n_states += len(chosen)
            if k:
                state = np.zeros(len(levels[k - 1][0]), np.int64)
                state[parent[begin]] = number
        starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return cls(*map(np.concatenate, (labels, weights, targets)), starts)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """The windows it was built from: every phrase whose count exceeds that of its continuations."""
        path, total = np.zeros((1, MAX_WORDS), np.uint64), np.zeros(1, np.int64)
        state, found = np.array([len(self.starts) - 2]), []
        for k in range(MAX_WORDS + 1):
            size = self.starts[state + 1] - self.starts[state]
            arc = np.repeat(self.starts[state] - np.cumsum(size) + size, size) + np.arange(size.sum())
            own = np.repeat(np.arange(len(state)), size)
            rest = total - np.bincount(own, self.weights[arc], len(state)).astype(np.int64)
            found.append((path[rest > 0], rest[rest > 0]))
            if not len(arc):
                break
            path = path[own]
            path[:, k] = self.labels[arc]
            total, state = self.weights[arc], self.targets[arc]
        return _keys(np.concatenate([p for p, _ in found])), np.concatenate([n for _, n in found])

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """Compose with ``phrases`` (rows of labels, 0 behind the end): the count of each, 0 if unknown."""
        source = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        arcs = _pairs(source, self.labels)
        order = np.argsort(arcs)
        state = np.full(len(phrases), len(self.starts) - 2)
        out = np.zeros(len(phrases), np.int64)
        for k in range(MAX_WORDS):
            go = np.flatnonzero(phrases[:, k])
            wanted = _pairs(state[go], phrases[go, k])
            at = np.minimum(np.searchsorted(arcs, wanted, sorter=order), max(0, len(arcs) - 1))
            hit = arcs[order[at]] == wanted if len(arcs) else np.zeros(len(go), bool)
            out[go], state[go] = 0, 0
            out[go[hit]], state[go[hit]] = self.weights[order[at[hit]]], self.targets[order[at[hit]]]
        return out

    def pack(self) -> bytes:
        head = np.array([len(self.labels), len(self.starts)], np.int64)
        parts = (head, self.labels, self.weights.astype(np.int64), self.targets.astype(np.uint32), self.starts.astype(np.uint32))
        return zstandard.ZstdCompressor(level=1).compress(b"".join(p.tobytes() for p in parts))

    @classmethod
    def unpack(cls, packed: bytes) -> CountAutomaton:
        data = zstandard.ZstdDecompressor().decompress(packed)
        arcs, states = np.frombuffer(data, np.int64, 2)
        labels, weights = np.frombuffer(data, np.uint64, arcs, 16), np.frombuffer(data, np.int64, arcs, 16 + 8 * arcs)
        targets = np.frombuffer(data, np.uint32, arcs, 16 + 16 * arcs).astype(np.int64)
        return cls(labels, weights, targets, np.frombuffer(data, np.uint32, states, 16 + 20 * arcs).astype(np.int64))


def _sampled_windows(frequent, step: int):
    def run(batches):
        for keys, counts in _shards(batches, frequent.value):
            yield pd.DataFrame({"key": np.repeat(keys, counts)[step // 2::step].tolist()})
    return run


def _range_automata(frequent, cuts: np.ndarray):
    """Per shard and prefix range, the automaton of the shard's windows in that range."""
    def run(batches):
        for keys, counts in _shards(batches, frequent.value):
            at = [0, *np.searchsorted(keys, cuts), len(keys)]
            found = [(i, CountAutomaton.build(keys[a:b], counts[a:b]).pack()) for i, (a, b) in enumerate(zip(at, at[1:])) if b > a]
            yield pd.DataFrame(found, columns=["range", "automaton"])
    return run


def _united(min_count: int):
    """Unite a range's automata: its frequent phrases, and those that may continue in a neighbouring range."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        windows = [CountAutomaton.unpack(a).windows() for a in group["automaton"]]
        keys, counts = _summed(np.concatenate([k for k, _ in windows]), np.concatenate([n for _, n in windows]))
        rows, frames = _rows(keys), []
        for k, (first, total, of_key) in enumerate(phrase_counts(keys, counts), 1):
            keep = total >= min_count
            keep[[i for i in (of_key[0], of_key[-1]) if i >= 0]] = True
            frames.append(pd.DataFrame({"phrase": list(rows[first[keep], :k].view(np.int64)), "f": total[keep]}))
        return pd.concat(frames)
    return run


def _matrix(phrases: pd.Series) -> np.ndarray:
    out = np.zeros((len(phrases), MAX_WORDS), np.int64)
    for i, phrase in enumerate(phrases):
        out[i, :len(phrase)] = phrase
    return out.view(np.uint64)


def _part_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Counts of the group's wanted parts, read from the automaton of its phrases (the rows with a count)."""
    held = group["f"].notna()
    rows, wanted = _matrix(group["part"][held]), group[~held]
    order = np.lexsort(rows.T[::-1])
    counts = group["f"][held].to_numpy().astype(np.int64)
    automaton = CountAutomaton.build(_keys(rows[order]), counts[order], whole=True)
    return wanted[["phrase", "cut", "side"]].assign(f=automaton.counts(_matrix(wanted["part"])))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = job_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _frequent_words(words: DataFrame) -> np.ndarray:
    """Bitmap of the frequent words' labels by their lowest bits; its size doesn't depend on the corpus."""
    bit = F.col("label").bitwiseAND((1 << FILTER_BITS) - 1) + 1
    bits = words.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    out = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for bucket, part in bits.collect():
        out[(bucket - 1) * len(part):bucket * len(part)] = np.frombuffer(part, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, words: DataFrame, total: int, min_count: int, windows_per_range: int) -> DataFrame:
    """Every phrase of up to four words found ``min_count`` times: ``phrase`` (labels of its words) and count ``f``."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent_words(words))
    ranges, cuts = math.ceil(total / windows_per_range), np.zeros(0, KEY)
    if ranges > 1:  # some windows of every 50th text tell where ranges of about equal size begin
        some = docs.where(F.pmod(F.xxhash64("text"), F.lit(50)) == 0)
        sample = some.mapInPandas(_sampled_windows(frequent, max(1, windows_per_range // 5000)), "key binary").collect()
        found = np.sort(np.array([bytes(r.key) for r in sample], dtype=KEY))
        cuts = np.unique(found[np.linspace(0, len(found), ranges, endpoint=False).astype(int)[1:]]) if len(found) else cuts
    shards = docs.mapInPandas(_range_automata(frequent, cuts), "range int, automaton binary")
    united = shards.repartition(max(1, ranges), "range").groupBy("range").applyInPandas(_united(min_count), "phrase array<long>, f long")
    return united.groupBy("phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count)


def _cut_scores(phrases: DataFrame, n_phrases: int, salts: int = 8) -> DataFrame:
    """Per phrase of several words, the cut with the lowest score: ``phrase``, ``l``, ``r`` and ``score``.

    Parts are looked up in groups of phrases; as some parts belong to a good
    share of all phrases, a group is held ``salts`` times.
    """
    groups = F.lit(math.ceil(n_phrases / 100_000))
    held = phrases.select(F.col("phrase").alias("part"), "f", F.pmod(F.xxhash64("phrase"), groups).alias("g"),
                          F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("s"))
    several = phrases.where(F.size("phrase") > 1)
    cuts = several.select("phrase", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
    sides = F.array(F.struct(F.lit("l").alias("side"), F.slice("phrase", F.lit(1), F.col("cut")).alias("part")),
                    F.struct(F.lit("r").alias("side"), F.slice("phrase", F.col("cut") + 1, F.size("phrase")).alias("part")))
    wanted = cuts.select("phrase", "cut", F.inline(sides)).withColumn("g", F.pmod(F.xxhash64("part"), groups)).withColumn(
        "s", F.pmod(F.xxhash64("phrase", "cut"), F.lit(salts)).cast("int"))
    found = held.unionByName(wanted, allowMissingColumns=True).groupBy("g", "s").applyInPandas(
        _part_counts, "phrase array<long>, cut int, side string, f long")
    sums = found.groupBy("phrase", "cut").agg(*[F.max(F.when(F.col("side") == c, F.col("f"))).alias(c) for c in "lr"])
    scored = sums.join(phrases, "phrase").withColumn(
        "score", F.expr("(CAST(2000000 AS DECIMAL(38, 0)) * f) DIV (l + r)"))
    best = scored.groupBy("phrase").agg(F.first("f").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    return best.select("phrase", "a", "best.l", "best.r", "best.score")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = 30, top: int = 2000,
                 part_percent: int = 80, windows_per_range: int = 2_000_000) -> DataFrame:
    """The best ``top`` phrases of two to four words in every language.

    Words are cut at blanks and phrases don't reach over punctuation or line
    breaks. A phrase found ``a`` times (``min_count`` at least), cut into parts
    found ``l`` and ``r`` times, scores 2,000,000 a / (l + r), rounded down; its
    worst cut counts, the earliest of equals. A phrase that is mostly part of a
    longer one (``part_percent``) is left out. ``n`` is the number of words of
    the language. Equal scores are ordered by count and then by phrase. A null
    language is ``und``; null and empty texts hold no words, and repeated rows
    count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = docs.mapInPandas(_word_counts, "lang string, word string, label long, n long")
    words = _stored(counted.groupBy("lang", "word", "label").agg(F.sum("n").alias("n")), "words")
    sizes = _stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "word-totals")
    frequent = words.where(F.col("n") >= min_count)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    phrases = _stored(frequent_phrases(docs, frequent, total, min_count, windows_per_range), "phrases")
    scored = _cut_scores(phrases, max(1, phrases.count()))

    size = F.size("phrase")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("phrase"), "f").groupBy("phrase").agg(F.max("f").alias("_f"))
    kept = scored.join(longer, "phrase", "left").where(
        F.col("_f").isNull() | (100 * F.col("_f") < part_percent * F.col("a"))).drop("_f")

    each = kept.select("phrase", F.posexplode("phrase").alias("i", "label"))
    spelled = each.join(frequent.select("label", "word", "lang"), "label").groupBy("phrase").agg(
        F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("i", "word"))).alias("w"))
    named = kept.join(spelled, "phrase").withColumn("phrase", F.array_join(F.transform("w", lambda w: w["word"]), " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n",
                                             F.col("score").cast("long").alias("score"))
