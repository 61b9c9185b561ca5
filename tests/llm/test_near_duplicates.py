"""Near-duplicate classes against a brute-force comparison of all shingle sets."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from screenwright.llm.near_dedup import near_duplicates


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            common = len(sets[i] & sets[j])
            if j < i and root[i] != root[j] and common and 100 * common >= 75 * (len(sets[i] | sets[j])):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def made_texts():
    """Made-up texts: one large group of edited copies, exact copies, short, blank and missing texts."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(9999)}" for _ in range(150)]
    texts = {}
    for i in range(150):
        copy = list(base)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
        texts[i] = " ".join(copy)
    for i in range(150, 250):
        texts[i] = " ".join(f"y{rng.randrange(9999)}" for _ in range(rng.randrange(3, 60)))
    return texts | {300: "One two", 301: "one  TWO", 302: None, 303: " ", 304: "", 305: texts[7], 306: "one two three"}


def test_classes_equal_brute_force(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for block in (1000, 40):  # a small block cuts the large group, which must not change anything
        got = near_duplicates(docs, block=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_missing_keys_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f")],
                                 "doc_id long, text string").withColumn("id", F.lit("x"))
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=repr)
    assert got == [(2, 2, 2, True), (2, 2, 2, True), (4, 2, 2, False), (None, 2, None, True)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame(list(made_texts().items()), "doc_id long, text string")
    near_duplicates(docs).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
