"""Quality rules and line dedup against plain-Python statements and hand-made rows."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from screenwright.llm.line_dedup import drop_frequent_lines
from screenwright.llm.quality import clean_documents

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_statement(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    odd = {-1: None, -2: "", -3: " \t\v\f\r\n ", -4: "a b c a b c a b c", -5: "x\ty\n\nx\ty\n x y", -6: "é😀 " * 30_000}
    docs = docs.unionByName(spark.createDataFrame(list(odd.items()), docs.schema))
    texts |= odd
    got = clean_documents(docs).select("doc_id", "quality.*").collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(texts[r.doc_id])
        failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
        assert r.base_failed == failed and not (failed and r.kept)


def test_good_documents_stay_and_junk_goes(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    labels = spark.read.parquet(f"{medium}/labels.parquet").select("doc_id", F.col("quality").alias("good"))
    judged = clean_documents(docs).where("not quality.base_failed").join(labels, "doc_id")
    assert judged.where("good = 1 and not quality.kept").count() == 0
    assert judged.where("good = 0 and quality.kept").count() == 0


def test_failing_lines_are_removed(spark):
    prose = "This sentence has some words in it, and it ends as it should. " * 8
    text = f"Home | News | About | Contact\n{prose}\nWIN NOW!! BUY NOW!! GO!!\n\n{prose}\nClick here to read more."
    row = clean_documents(spark.createDataFrame([(text, 1)], "text string, quality int")).first()
    assert row.quality.clean_text == f"{prose}\n\n{prose}" and row.quality.n_removed_lines == 3


def test_filter_on_the_verdict_and_empty_table(spark):
    docs = spark.createDataFrame([("word " * 60 + ".",), (None,)], "text string")
    assert clean_documents(docs).where("quality.kept").count() == 0
    assert clean_documents(docs.limit(0)).count() == 0


def test_site_boilerplate_is_relative_to_the_site(spark):
    rows = [("big", f"Menu\nStory {i}\nMenu") for i in range(20)] + [("other", "Menu\nTale")] * 3
    rows += [(None, f"Banner\nNote {i}") for i in range(6)] + [("big", None), ("big", "")]
    pages = spark.createDataFrame(rows, "host string, text string").withColumn("n_dropped_lines", F.lit("x"))
    got = Counter((r.host, r.text, r.n_dropped_lines) for r in drop_frequent_lines(pages, F.col("host")).collect())
    want = Counter([("big", f"Story {i}", 2) for i in range(20)] + [("other", "Menu\nTale", 0)] * 3
                   + [(None, f"Note {i}", 1) for i in range(6)] + [("big", None, 0), ("big", "", 0)])
    assert got == want
    assert drop_frequent_lines(pages.limit(0), F.col("host")).count() == 0


def test_line_on_few_percent_of_a_large_site_is_boilerplate(spark):
    lines = [[f"Story {i}"] + ["Notice"] * (i % 50 == 0) + ["Licence"] * (i % 100 == 1) + ["Refrain"] * (i < 2) for i in range(1000)]
    rows = [("large", "\n".join(x)) for x in lines] + [("small", f"Notice\nTale {i}") for i in range(2)]
    pages = spark.createDataFrame(rows, "host string, text string")
    got = Counter(line for r in drop_frequent_lines(pages, F.col("host")).collect() for line in r.text.split("\n"))
    assert (got["Notice"], got["Licence"], got["Refrain"]) == (2, 0, 2)
    assert sum(n for line, n in got.items() if line.startswith(("Story", "Tale"))) == 1002


def test_copied_pages_stay_whole(spark):
    pages = []
    for i in range(6):  # exact copies, and copies with a changed line each
        lines = [f"Line {k} of a page that was copied to other places of this site." for k in range(10)]
        pages += ["\n".join(lines).upper(), "\n".join([*lines[:i], f"Changed {i}", *lines[i + 1:], "Notice"])]
    rows = [("site", p) for p in pages] + [("site", f"Story {i} of many others\nNotice") for i in range(200)]
    table = spark.createDataFrame(rows, "host string, text string")
    got = Counter(r.text for r in drop_frequent_lines(table, F.col("host")).collect())
    assert all(got[p] == pages.count(p) for p in pages)
    assert sum(n for text, n in got.items() if text.startswith("Story") and "Notice" not in text) == 200
