"""The jobs over corpus tables as they are run, with every stated column worked out again in plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from screenwright.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_languages(spark, folder, texts):
    known = {r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang").distinct().collect()} - {None}
    got = by_id(queries.document_languages(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        assert r.held_out == (fold(i, 3) == 1) and 0 <= r.score <= 1
        has_letters = any(c.isalpha() for c in texts[i] or "")
        assert r.lang_pred in known if has_letters else r.lang_pred == "und"


def test_secrets(spark, folder, texts):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    rules = [("assign", assign, lambda m: len(m[2]) >= 6), ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    got = by_id(queries.document_secrets(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, rule, long) in enumerate(rules)
                 for m in rule.finditer(texts[i] or "") if long(m)]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        counts = Counter(s[2] for s in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(r.spans.split(","))


def test_scores(spark, folder, texts):
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}  # None is the end
    counts = Counter(w for i, words in tokens.items() if fold(i, 7) != 2 for w in words)
    total = sum(counts.values())
    got = by_id(queries.document_scores(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            fold(i, 7) == 2, len(tokens[i]), sum(counts[w] > 0 for w in tokens[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_near_duplicates(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= 75 * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (small + large - both) and root[a] != root[b]:
                    low, high = sorted((root[a], root[b]))
                    root = {i: low if r == high else r for i, r in root.items()}
    got = by_id(queries.document_classes(spark, folder))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def test_quality_measures(spark, folder, texts):
    got = by_id(queries.document_quality(spark, folder))
    assert got.keys() == texts.keys()
    for i, r in got.items():
        text = texts[i] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        twice = {w for w, n in Counter(windows).items() if n > 1}
        repeated = len({k + j for k, w in enumerate(windows) if w in twice for j in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and r.kept)


def test_archives(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()}
    last = {}
    for i, html in pages.items():
        last[html] = max(i, last.get(html, i))
    got = by_id(queries.page_archive(spark, folder), "page_id")
    assert got.keys() == pages.keys()
    for i, r in got.items():
        html = pages[i]
        revisit = len(html) >= 1000 and last[html] != i
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (
            len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", last[html] if revisit else None)
