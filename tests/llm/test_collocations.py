"""Phrases and their scores against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from screenwright.llm.collocations import KEY, CountAutomaton, _keys, collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(docs, least, top=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        most = Counter()
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        most[p[i:j]] = max(most[p[i:j]], a)
        scored = []
        for p, a in found.items():
            if 100 * most[p] >= 80 * a:
                continue
            score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(rows)


def made_docs():
    """Made-up texts with fixed phrases, all kinds of breaks, repeated rows and missing values."""
    rng = random.Random(2)
    words = ["the", "old", "mill", "ÉTÉ", "été", "river", "a", "b|c", "x y", "New", "York", "in", "of", "on"]
    docs = []
    for i in range(400):
        parts = []
        for _ in range(rng.randrange(40)):
            parts += rng.choice([["New", "York"], ["in", "the", "old", "mill"], [rng.choice(words)], [f"rare{rng.randrange(999)}"]])
            parts.append(rng.choice(["", "", "", ".", ",", "\n", "\t", "  ", "\r\n", "!"]))
        docs.append((rng.choice(["en", "en", "en", "fr", None]), " ".join(parts)))
    return docs + [("en", None), ("en", ""), (None, "..."), ("fr", "the old mill. " * 300)] + docs[:20]


def test_phrases_equal_brute_force_in_one_range_and_in_many(spark):
    docs = made_docs()
    table = spark.createDataFrame(docs, "lang string, text string").selectExpr("*", "1 AS phrase", "2 AS n")
    want = brute_force(docs, 30)
    assert len(want) > 20
    for size in (2_000_000, 300):
        got = collocations(table, windows_per_range=size)
        assert got.columns == COLUMNS and sorted(map(tuple, got.collect())) == want
    assert collocations(table.limit(0)).count() == 0
    assert sorted(map(tuple, collocations(table, top=7).collect())) == brute_force(docs, 30, 7)


def test_automaton_keeps_windows_and_shares_endings():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 6, (3000, 4), dtype=np.uint64)
    rows[rng.random(3000) < 0.3, 3] = 0
    keys, counts = np.unique(_keys(rows), return_counts=True)
    packed = CountAutomaton.build(keys, counts).pack()
    automaton = CountAutomaton.unpack(packed)
    got = dict(zip(*(x.tolist() for x in automaton.windows())))
    assert got == dict(zip(keys.tolist(), counts.tolist()))
    asked = np.array([[1, 0, 0, 0], [2, 3, 0, 0], [4, 1, 5, 0], [9, 0, 0, 0]], dtype=np.uint64)
    assert automaton.counts(asked).tolist() == [int((rows[:, :n] == a[:n]).all(axis=1).sum()) for a, n in zip(asked, (1, 2, 3, 1))]
    same = np.array([[a, 7, 8, 9] for a in range(1, 50)], dtype=np.uint64)
    assert len(CountAutomaton.build(_keys(same), np.ones(49, np.int64)).labels) == 49 + 3
    assert not len(CountAutomaton.build(np.zeros(0, KEY), np.zeros(0, np.int64)).windows()[0])
