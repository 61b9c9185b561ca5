"""The trie of conversation openings against a plain dictionary of all openings."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

from screenwright.llm.prefix_trie import prefix_trie, turn_sequences
from screenwright.llm.queries import conversation_openings

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Nodes by their opening, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = {node: [other for other in members if other[:len(node)] == node] for node in members}
    rows = []
    for node, convs in members.items():
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below[node] if n)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below[node]),
                     sum(sum(o[:len(n)] == n for o in below[node]) == 1 for n in below[node]), saved,
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def made_conversations():
    """Made-up conversations with few different turns, so that many openings are shared."""
    rng = random.Random(5)
    turns = [("user", "one two"), ("user", "one"), ("bot", "one two"), ("", ""), ("user", "a b c d e")]
    found = {i: [rng.choice(turns) for _ in range(rng.randrange(7))] for i in range(120)}
    found |= {i: [turns[0]] * 5 for i in range(200, 230)}
    return {c: t for c, t in found.items() if t} | {500: [turns[4]] * 60}


def table(spark, conversations):
    rows = [(c, i or None, r or None, t or None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)


def test_nodes_equal_brute_force_however_the_order_is_cut(spark):
    conversations = made_conversations()
    want = brute_force(conversations)
    sequences = turn_sequences(table(spark, conversations))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    old = {name: spark.conf.get(name) for name in settings}
    assert sorted(map(tuple, prefix_trie(sequences).collect()), key=str) == want
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted(map(tuple, prefix_trie(sequences).collect()), key=str) == want
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_odd_rows(spark):
    assert prefix_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
    rows = [(1, 1, "a", "x"), (1, None, None, None), (None, 1, "a", "x"), (2, 0, "", ""), (2, 0, "", ""), (2, 5, "a", "x")]
    got = prefix_trie(turn_sequences(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS key", "2 AS seq"))).collect()
    assert sorted(map(tuple, got), key=str) == brute_force({1: [("", ""), ("a", "x")], 2: [("", ""), ("", ""), ("a", "x")]})


def test_conversations_with_given_openings(spark, medium, odd):
    for folder in (medium, odd):
        rows = spark.read.parquet(f"{folder}/conversations.parquet").collect()
        own = defaultdict(list)
        for r in sorted(rows, key=lambda r: (r.turn is not None, r.turn or 0, (r.role or "").encode(), (r.text or "").encode())):
            own[r.conv_id].append((r.role or "", r.text or ""))
        heads = {c: zlib.crc32(str(c).encode()) % 4 for c in own}
        rebuilt = {c: own.get(c - c % 20, [])[:h] + own[c][h:] for c, h in heads.items()}
        assert sorted(map(tuple, conversation_openings(spark, folder).collect()), key=str) == brute_force(rebuilt)
