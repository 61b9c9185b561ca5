"""Token ids against the tiktoken library, and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from screenwright.llm.bpe import SPLIT_PATTERN, Encoder, codec, n_tokens
from screenwright.llm.queries import token_round_trip


@pytest.fixture(scope="module")
def rank_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoder(rank_path):
    with open(rank_path, "rb") as file:
        return Encoder(file.read(), SPLIT_PATTERN)


def test_ids_equal_the_library(encoder):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    rng = random.Random(1)
    letters = [chr(c) for c in (*range(300), 0x2028, 0x3000, 0x4E2D, 0x1F600, 0x0301)] + [" "] * 60 + list("etaoin") * 10
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(1500)]
    texts += ["".join(rng.choices([*map(chr, range(128)), *"  'sx1"], k=40)) for _ in range(500)]
    texts += ["a" * 5000, " " * 300, "ab" * 999, "<|endoftext|>"]
    texts += ["".join(rng.choices(["a", "aa", "ba", "the", "ing", "é", "t", "h", "e", "n"], k=rng.randrange(300, 4000))) for _ in range(60)]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_columns_round_trip(spark, rank_path):
    encode, decode, both = codec(spark, rank_path)
    texts = [None, "", "naïve café 東京", "x " * 50_000, "same", "same"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", encode("text").alias("ids"))
    got = rows.select("text", n_tokens(rows.ids).alias("n"), decode("ids").alias("back")).collect()
    assert len(got) == len(texts)
    for r in got:
        assert bytes(r.back).decode() == (r.text or "") and (r.n == 0) == (not r.text)
    assert rows.limit(0).select(decode("ids")).count() == 0
    at_once = rows.select("ids", both("text").alias("r")).collect()
    assert [(r.r.tokens, r.r.decoded) for r in at_once] == [(r.ids, (t or "").encode()) for r, t in zip(at_once, texts)]


def test_a_million_letters_without_a_blank(encoder):
    rng = random.Random(2)
    text = "".join(rng.choices(["tion", "er", "the", "a", "b", "ing", "ou", "st", "wh"], k=400_000))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == library.encode_ordinary(text)


def test_registered_columns(spark, medium, odd, encoder):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    for folder in (medium, odd):
        want = []
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            ids = library.encode_ordinary(r.text or "")
            want.append((r.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256((r.text or "").encode()).hexdigest()))
        assert sorted(map(tuple, token_round_trip(spark, folder).collect()), key=str) == sorted(want, key=str)
