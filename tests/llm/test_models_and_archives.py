"""Language identification and scoring on held-out documents; archives read back."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from screenwright.llm.language import in_fold, language_dictionaries, language_of
from screenwright.llm.language_model import Vocabulary, fit_corpus, fit_pairs, score_texts, tokens
from screenwright.llm.warc import read_archives, write_archives
from screenwright.session import job_folder


def test_language_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    classify = language_of(spark, language_dictionaries(docs.where(~held_out)))
    right = docs.where(held_out & (F.length("text") > 50)).select(F.avg((classify("text")["lang"] == F.col("lang")).cast("int")))
    assert right.first()[0] > 0.98
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("the " * 40_000,)], "text string")
    got = odd.select(classify("text").alias("p")).select("p.*").collect()
    assert [r.lang for r in got[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in got)
    assert got[3].lang in ("de", "en", "es", "fr")


def test_nothing_learned_is_undetermined(spark):
    docs = spark.createDataFrame([("some text", None)], "text string, lang string")
    assert docs.select(language_of(spark, language_dictionaries(docs))("text")["lang"]).first()[0] == "und"


def test_scores_by_counts_and_by_model(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "new-word " * 9), (-3, "new-word " * 9)], docs.schema))
    learn = F.col("doc_id") % 5 > 0
    got = score_texts(docs, learn, vocabulary=200, frequent_share=1e-3).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    counts = Counter(t for r in docs.where(learn).collect() for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == docs.count()
    for r in got:
        own = tokens(texts[r.doc_id])
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        assert (r.lm.n_tokens, r.lm.n_known, r.lm.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert math.isclose(r.lm.base_score, base, rel_tol=1e-9) and r.lm.score < 0
    held = [r.lm for r in got if r.doc_id > 0 and r.doc_id % 5 == 0]
    assert sum(x.score for x in held) > sum(x.base_score for x in held)
    assert score_texts(docs, F.lit(False)).first().lm.train_tokens == 0


def test_fitted_pairs_are_normalised_and_learned():
    pairs = np.full((6, 6), 1.0)
    pairs[np.arange(6), (np.arange(6) + 1) % 6] = 200
    logs = fit_pairs(pairs).log_probabilities()
    assert np.allclose(np.exp(logs).sum(axis=1), 1, atol=1e-4)
    assert (logs.argmax(axis=1) == (np.arange(6) + 1) % 6).all()


def test_tokens_outside_the_most_frequent_learn_from_their_own_pairs(spark):
    words = [f"word{i}" for i in range(40)]
    texts = [" ".join(f"{'ab'[i % 2]} {words[i]} {'cd'[i % 2]}" for i in [*range(k, 40), *range(k)]) for k in range(20)]
    ids = {t: i for i, t in enumerate([b"a", b"b", b"c", b"d", b"", *(w.encode() for w in words)])}
    model = fit_corpus(spark.createDataFrame([(t,) for t in texts] * 20, "text string"), Vocabulary(ids, alone=5, size=len(ids)))
    every = np.arange(len(ids))
    logs = np.array([model.log_probabilities(np.full(len(ids), i), every) for i in every])
    rare = model.log_probabilities(every, np.full(len(ids), -1))
    assert np.allclose(np.exp(logs).sum(axis=1) + np.exp(rare), 1, atol=1e-3)
    even, odd = every[5::2], every[6::2]
    assert (logs[0, even] > logs[1, even] + 1).all() and (logs[1, odd] > logs[0, odd] + 1).all()
    assert (logs[even, 2] > logs[even, 3] + 1).all() and (logs[odd, 3] > logs[odd, 2] + 1).all()


def test_archives_round_trip(spark):
    large = "é" * 600
    pages = [(1, "http://a/1", large), (2, "http://a/\r\n2", large), (3, None, None), (4, "u", ""), (5, "u", "x"), (6, "u", "x"),
             (7, "u", large), (None, "u", large), (8, "u", "<p>text</p>\r\n\r\n" * 4000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("record", F.lit("x"))
    listed = write_archives(table, job_folder(spark, "archives"), max_bytes=2000)
    got = {r.record: r for r in read_archives(spark, listed).collect()}
    assert len(got) == len(pages) == listed.agg(F.sum("records")).first()[0]
    for key, _, html in pages:
        row, payload = got[str(key)], (html or "").encode()
        revisit = html == large and key != 7
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "7") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    empty = write_archives(table.limit(0), job_folder(spark, "archives"))
    assert read_archives(spark, empty).count() == 0
