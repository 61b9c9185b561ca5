"""The corpus pipeline on made-up documents, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed, sentences=12):
    rng = random.Random(seed)
    return " ".join(" ".join(f"word{rng.randrange(5000)}" for _ in range(9)) + "." for _ in range(sentences))


def test_stages_keep_clean_documents_and_drop_the_rest(spark, workdir):
    item = "the seventh lamp burns only when the northern ferry is late. ask the keeper of the lower gate."
    clean = [(i, prose(i), "en", f"site{i % 3}", None) for i in range(1, 13)]
    rows = clean + [
        (20, prose(1), "en", "site1", 5),                       # exact copy of 1
        (21, prose(2) + " extra", None, None, 5),               # near copy of 2
        (3, prose(3), "en", "site0", None),                     # repeated row
        (30, f"{prose(30)} {item} {prose(31)}", "en", "x", 1),  # holds a benchmark item
        (31, "Home | News | About | More | " * 40, "en", "x", 1), (32, "too short.", "en", "x", 1),
        (33, "again and again. " * 60, "en", "x", 1), (34, None, None, None, None), (35, "", "en", "x", 0),
        (None, prose(40), None, None, None), (None, prose(40), None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, workdir).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted([str(r[0]) for r in clean] + ["None"])
    assert all(r.decodes and 4 * r.n_tokens == len(r.tokens) for r in got)


def test_one_whole_text_of_every_group_of_copies_stays(spark, workdir):
    def page(seed):
        return [prose(100 * seed + k, 1) for k in range(12)]

    same, edited = page(7), page(8)
    rows = [(i, "\n".join(same), "en", "site", 0) for i in range(6)]
    rows += [(10 + i, "\n".join([*edited[:i], edited[i].replace("word", "term", 1), *edited[i + 1:]]), "en", "site", 0) for i in range(6)]
    rows += [(100 + i, "\n".join(page(20 + i)), "en", "site", 0) for i in range(200)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.read.parquet(f"{workdir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
    got = {r.doc_id: r.text for r in docs.collect()}
    assert set(got) == {0, 10, *range(100, 300)} and got == {r[0]: r[1] for r in rows if r[0] in got}


def test_texts_under_one_id_are_judged_on_their_own(spark, workdir):
    rows = [(1, prose(1)), (2, prose(1) + " extra"), (2, prose(2)), (2, prose(2)), (3, prose(3)), (4, prose(2) + " extra"),
            (None, prose(4)), (None, prose(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.near_dedup(spark, docs, workdir).collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


def test_stages_take_empty_tables_and_return_their_columns(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, workdir)
        assert out.columns == docs.columns and out.count() == 0
    assert corpus_pipeline.encoding(spark, docs, workdir).count() == 0
