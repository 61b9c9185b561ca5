"""Trie of conversation openings: which conversations share which first turns.

Conversations are sorted by their turns, so that those with a common opening
stand together. The length of the common opening of two sorted neighbours is an
edge between them. Taken in descending order of length, the edges join
components of conversations by union-find, and every merge is a branching node
of the trie. Each part of the sorted order builds its own forest in this way.
Nodes that reach over a part's border are contracted to their sums, and parts
add these up.

Only digests of turns are sorted and gathered, 16 bytes a turn, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwright.llm.words import words
from screenwright.session import job_folder

DIGEST = 16
IDS_PER_CHUNK = 10_000
NO_IDS = hashlib.sha256(b"").digest()
NODE_TYPE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends binary, node binary, parent binary")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Per conversation its turns in order: ``conv_id`` and ``turns``, an array of ``digest`` and ``n_words``.

    Turns follow their number, nulls first; turns of equal number follow role and
    text (told by its first characters and its digest). A null role or text is
    empty. Rows without a conversation id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), role.alias("role"), F.substring(text, 1, 16).alias("start"), digest.alias("digest"),
        F.size(words(text)).alias("n_words")).alias("t"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.transform("t", lambda t: F.struct(t["digest"], t["n_words"])).alias("turns"))


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = job_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _id_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per sequence, the SHA-256 of its sorted conversation ids, fed chunk by chunk."""
    held, sha = None, hashlib.sha256()
    for batch in batches:
        done = []
        for seq, ids in zip(batch["seq"], batch["ids"]):
            if seq == held:
                sha.update(b",")
            else:
                if held is not None:
                    done.append((held, sha.digest()))
                held, sha = seq, hashlib.sha256()
            sha.update(ids.encode())
        yield pd.DataFrame(done, columns=["seq", "ends"])
    if held is not None:
        yield pd.DataFrame([(held, sha.digest())], columns=["seq", "ends"])


def _distinct_sequences(sequences: DataFrame) -> DataFrame:
    """One row per distinct sequence: its digests, words per turn, conversations and their ids' digest."""
    turns = F.col("turns")
    key = F.unhex(F.array_join(F.transform(turns, lambda t: t["digest"]), ""))
    members = sequences.select("conv_id", key.alias("key"), F.transform(turns, lambda t: t["n_words"]).alias("n_words"))
    members = members.withColumn("seq", F.md5("key"))
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    ids = members.groupBy("seq", chunk).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    ends = ids.repartition("seq").sortWithinPartitions("seq", "chunk").mapInPandas(_id_digests, "seq string, ends binary")
    distinct = members.groupBy("seq").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"),
                                          F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id"))
    return distinct.join(ends, "seq").drop("seq")


def common_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences of digests have in common at their start."""
    size = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint64, size // 8) != np.frombuffer(b, np.uint64, size // 8))
    return int(differ[0]) * 8 // DIGEST if len(differ) else size // DIGEST


@F.pandas_udf(T.IntegerType())
def _common(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([-1 if x is None or y is None else common_turns(x, y) for x, y in zip(a, b)])


def _path_ids(key: bytes, depth: int) -> list[bytes]:
    """Ids of the nodes on a sequence's path, from the root down to ``depth``."""
    path = hashlib.blake2b(digest_size=DIGEST)
    ids = [path.digest()]
    for k in range(depth):
        path.update(key[k * DIGEST:(k + 1) * DIGEST])
        ids.append(path.digest())
    return ids


class _Component:
    """Neighbouring sequences with a common opening, and the sums of its open (deepest common) node."""

    __slots__ = ("low", "high", "depth", "n", "conv_id", "leaves", "saved", "children", "ends", "waiting")

    def __init__(self, i: int, depth: int, n: int, conv_id: int, leaf: bool, ends: bytes):
        self.low = self.high = i
        self.depth, self.n, self.conv_id, self.leaves, self.ends = depth, n, conv_id, int(leaf), ends
        self.saved = self.children = 0
        self.waiting: list[list] = []  # finished nodes whose parent is the open node

    def absorb(self, other: _Component) -> None:
        """Take in a component whose open node is the same node."""
        self.low, self.high = min(self.low, other.low), max(self.high, other.high)
        self.conv_id, self.ends = min(self.conv_id, other.conv_id), self.ends or other.ends
        for name in ("n", "leaves", "saved", "children"):
            setattr(self, name, getattr(self, name) + getattr(other, name))
        few, many = sorted((self.waiting, other.waiting), key=len)
        many.extend(few)
        self.waiting = many


def part_forest(part: pd.DataFrame) -> list[list]:
    """Nodes of one part of the sorted sequences, deepest first, as rows of NODE_TYPE.

    ``before`` and ``after`` say how many turns the part's first and last
    sequence share with the neighbouring parts (-1 without one). Nodes down to
    there belong to several parts: they carry an id, and their sums are this
    part's share. Such a node counts as new only in the first part that has it.
    """
    keys, n_words = part["key"].tolist(), part["n_words"].tolist()
    before, after, last = int(part["before"].iloc[0]), int(part["after"].iloc[0]), len(keys) - 1
    shared = [before, *map(common_turns, keys, keys[1:]), after]
    first_ids, last_ids = _path_ids(keys[0], before), _path_ids(keys[last], after)
    sizes = [len(k) // DIGEST for k in keys]
    components = [_Component(i, size, n, conv, shared[i + 1] != size, ends) for i, (size, n, conv, ends) in enumerate(
        zip(sizes, part["n"].tolist(), part["conv_id"].tolist(), part["ends"].tolist()))]
    root = list(range(len(keys)))
    out: list[list] = []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def climb(c: _Component, depth: int) -> None:
        """Finish the component's nodes below ``depth``; the node at ``depth`` is then open."""
        for k in range(c.depth, depth, -1):
            known, continues = c.low == 0 and k <= before, c.high == last and k <= after
            size = n_words[c.low][k - 1] if k else 0
            c.saved += (c.n - (not known)) * size
            node = first_ids[k] if known else last_ids[k] if continues else None
            row = [c.conv_id, k, None, c.n, c.children, c.leaves, c.saved, c.ends, node, None]
            for child in c.waiting:
                child[2 if node is None else 9] = c.conv_id if node is None else node
            out.append(row)
            c.waiting, c.children, c.ends = [row], int(not known), None
        c.depth = depth

    for i in sorted(range(1, len(keys)), key=shared.__getitem__, reverse=True):
        a, b = find(i - 1), find(i)
        climb(components[a], shared[i])
        climb(components[b], shared[i])
        components[a].absorb(components[b])
        root[b], components[b] = a, None
    climb(components[find(0)], -1)
    return out


def _forests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forest of every part; a part's rows follow each other and may span batches."""
    names = [field.split()[0] for field in NODE_TYPE.split(", ")]
    held: list[pd.DataFrame] = []
    for batch in batches:
        for number, rows in batch.groupby("part", sort=False):
            if held and held[0]["part"].iloc[0] != number:
                yield pd.DataFrame(part_forest(pd.concat(held)), columns=names, dtype=object)
                held = []
            held.append(rows)
    if held:
        yield pd.DataFrame(part_forest(pd.concat(held)), columns=names, dtype=object)


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """Nodes of the trie of ``sequences`` (``conv_id`` once each, and ``turns`` as of :func:`turn_sequences`).

    A node stands for one distinct opening of ``depth`` turns, from the root (0)
    down. ``conv_id`` is the smallest conversation that starts with it and
    ``parent_conv_id`` that of the opening one turn shorter. ``n_convs`` counts
    conversations, ``n_children`` the different next turns and ``n_leaves`` the
    childless nodes below, the node included. ``saved_tokens`` is what a shared
    cache of openings saves: the words of every turn below, once per
    conversation but the first. ``ends_sha256`` identifies the conversations that
    end at the node. Equal conversations of any number are one sequence; an
    empty table has no nodes.
    """
    distinct = _distinct_sequences(sequences)
    rows = _stored(distinct.repartitionByRange("key").withColumn("part", F.spark_partition_id()), "sorted-sequences")
    order = Window.orderBy("part")  # one row per part
    borders = rows.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "part", F.lag("high").over(order).alias("prior"), "low", "high", F.lead("low").over(order).alias("next"))
    borders = _stored(borders.select("part", _common("prior", "low").alias("before"),
                                     _common("high", "next").alias("after")), "borders")
    parts = rows.join(borders, "part").repartition("part").sortWithinPartitions("part", "key")
    nodes = _stored(parts.mapInPandas(_forests, NODE_TYPE), "forests")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    joint = _stored(nodes.where("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums, F.max("ends").alias("ends"),
        F.max("parent").alias("parent")), "joint-nodes")
    whole = nodes.where("node is null").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                               "saved_tokens", "ends", "parent")
    every = whole.unionByName(joint.drop("node").withColumn("parent_conv_id", F.lit(None).cast("long")))
    parents = joint.select(F.col("node").alias("parent"), F.col("conv_id").alias("_parent"))
    return every.join(parents, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.lower(F.hex(F.coalesce("ends", F.lit(NO_IDS)))).alias("ends_sha256"))
