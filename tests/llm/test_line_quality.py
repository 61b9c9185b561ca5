"""The chain over lines against sums over all labellings, and quality of documents held out from learning."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from screenwright.llm.line_quality import LineField, learn_line_field, marginals, quality_of
from screenwright.llm.queries import document_ratings


def test_marginals_equal_sums_over_all_labellings():
    rng = np.random.default_rng(4)
    lengths, steps = np.array([6, 3, 1]), rng.normal(size=(2, 2))
    scores = rng.normal(size=(3, 6, 2)) * 3
    got, pairs = marginals(scores, lengths, steps)
    all_pairs = np.zeros((2, 2))
    for chain, n in enumerate(lengths):
        weights = {y: np.exp(sum(scores[chain, t, k] for t, k in enumerate(y)) + sum(steps[a, b] for a, b in zip(y, y[1:])))
                   for y in product((0, 1), repeat=int(n))}
        total = sum(weights.values())
        for t in range(n):
            assert np.isclose(got[chain, t, 1], sum(w for y, w in weights.items() if y[t]) / total)
        for y, w in weights.items():
            for a, b in zip(y, y[1:]):
                all_pairs[a, b] += w / total
    assert np.allclose(pairs, all_pairs)


def test_scores_do_not_depend_on_the_company_of_a_text():
    good, bad = "A plain sentence of words.\nAnother one follows here.", "$$$ ### | | |\n%%% | &&&"
    field = LineField.fit([good, bad] * 5, [1, 0] * 5)
    texts = [good, bad, None, "", "\n\n", "é" * 5, f"{good}\n" * 3000, "x" * 100_000]
    together = field.scores(texts)
    assert together[0] > 0.9 and together[1] < 0.1 and together[6] > 0.9 and (together >= 0).all() and (together <= 1).all()
    assert np.allclose(together, [field.scores([t])[0] for t in texts])
    assert together[2] == together[3]


def test_held_out_documents_and_odd_rows(spark, medium, odd):
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", "quality")
    rated = document_ratings(spark, medium).join(labels, "doc_id").where("held_out")
    right, n = rated.select(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 50 and right > 0.95
    rows = document_ratings(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "x", 1), (2, None, 0), (3, "", None)], "doc_id long, text string, label int")
    field = learn_line_field(docs, docs)
    assert field is None
    assert {r[0] for r in docs.select(quality_of(spark, field)("text")).collect()} == {0.5}
