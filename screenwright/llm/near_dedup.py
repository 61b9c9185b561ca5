"""Near-duplicate documents by b-bit MinHash.

A document is its set of distinct 5-word shingles. Documents with equal sets
are one class, and only class representatives are compared. MinHash bands bring
candidates together; of every minimum only the low bits are kept, packed into a
signature, and the share of equal bits, corrected for chance collisions,
estimates the similarity. Pairs that may reach the threshold are then confirmed
on their full shingle sets, so an estimate never decides a link.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwright.session import job_folder

BANDS, BAND_ROWS, LOW_BITS, SHINGLE_WORDS = 32, 4, 4, 5


class _WordHashes(dict):
    """64-bit hash of each word, kept while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        value = self[word] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> _WordHashes:
    return _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are cut at ASCII white space with A-Z in lower case. A text of fewer
    than five words is one shingle, and a text without words has none.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(_word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    if not width:
        return hashes
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = (out ^ hashes[k:k + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return np.unique(out)


@lru_cache(maxsize=1)
def _factors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(7)
    return tuple(rng.integers(0, 2 ** 32, (BANDS * BAND_ROWS, 1), dtype=np.uint32) for _ in range(2))


def minima(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set, one per hash function; long sets are taken in blocks."""
    factor, shift = _factors()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.min([((factor | np.uint32(1)) * short[i:i + 2048] + shift).min(axis=1)
                   for i in range(0, len(short), 2048)], axis=0)


def _sketch(text: str | None) -> tuple[int, bytes, list[int], bytes]:
    """Number of shingles, digest of the set, one hash per band, and the packed low bits of all minima."""
    shingles = shingle_set(text)
    if not len(shingles):
        return 0, b"", [], b""
    lows = minima(shingles)
    bands = np.zeros(BANDS, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for column in lows.reshape(BANDS, BAND_ROWS).T:
        bands = (bands ^ column) * np.uint64(0x9E3779B97F4A7C15)
        bands ^= bands >> np.uint64(32)
    nibbles = (lows & np.uint32(2 ** LOW_BITS - 1)).astype(np.uint8)
    return (len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
            bands.view(np.int64).tolist(), (nibbles[::2] | nibbles[1::2] << 4).tobytes())


def _sketches(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_sketch(t) for t in texts], columns=["n", "set_key", "bands", "signature"])


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature (8-byte words) to others, from counts of equal 4-bit values."""
    differ = one ^ others
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1)
    chance = 2.0 ** -LOW_BITS
    return (1 - unequal / (BANDS * BAND_ROWS) - chance) / (1 - chance)


def _forest(n: int, linked) -> list[tuple[int, int]]:
    """Edges that connect what ``linked(node, others)`` connects: at most n - 1, never all pairs."""
    left, queue, edges = np.arange(n), [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
            continue
        node = queue.pop()
        hit = linked(node, left)
        edges += [(node, other) for other in left[hit]]
        queue += left[hit].tolist()
        left = left[~hit]
    return edges


def _runs(batches, key: str):
    """Consecutive rows of equal key as dictionaries of arrays, also across batches."""
    held = None
    for batch in batches:
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1)]
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        for start, end in zip(cuts, cuts[1:]):
            yield {c: v[start:end] for c, v in columns.items()}
        held = batch.iloc[cuts[-1]:]
    if held is not None and len(held):
        yield {c: held[c].to_numpy() for c in held.columns}


def _signatures(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), np.uint64).reshape(len(values), -1)


def _edges_frame(ids: np.ndarray, edges: list[tuple[int, int]]) -> pd.DataFrame:
    pairs = ids[np.array(edges, dtype=np.int64).reshape(-1, 2)]
    return pd.DataFrame({"a": pairs.max(axis=1), "b": pairs.min(axis=1)})


def _possible_links(least: float):
    """Per bucket, edges between documents whose estimated similarity reaches ``least``."""
    def run(batches):
        frames, size = [], 0
        for group in _runs(batches, "task"):
            signatures = _signatures(group["signature"])
            edges = _forest(len(signatures), lambda i, o: estimated_similarity(signatures[i], signatures[o]) >= least)
            if edges:
                frames.append(_edges_frame(group["id"], edges))
                size += len(edges)
            if size > 10_000:
                yield pd.concat(frames)
                frames, size = [], 0
        if frames:
            yield pd.concat(frames)
    return run


def _confirmed_links(least: float, percent: int):
    """Per candidate group, edges between documents whose full shingle sets are similar enough."""
    def run(batches):
        for group in _runs(batches, "task"):
            signatures, sets = _signatures(group["signature"]), [shingle_set(t) for t in group["text"]]
            sizes = np.array([len(s) for s in sets])

            def linked(node: int, others: np.ndarray) -> np.ndarray:
                maybe = np.flatnonzero(estimated_similarity(signatures[node], signatures[others]) >= least)
                hit = np.zeros(len(others), dtype=bool)
                if len(maybe):
                    chosen = others[maybe]
                    flat, own = np.concatenate([sets[i] for i in chosen]), sets[node]
                    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
                    starts = np.concatenate([[0], np.cumsum(sizes[chosen])[:-1]])
                    common = np.add.reduceat((own[at] == flat).astype(np.int64), starts)
                    hit[maybe] = 100 * common >= percent * (sizes[node] + sizes[chosen] - common)
                return hit

            edges = _forest(len(sets), linked)
            if edges:
                yield _edges_frame(group["id"], edges)
    return run


def _in_tasks(members: DataFrame, group: str, block: int) -> DataFrame:
    """Deal ``members`` to tasks by ``group``, sorted, with at most about two blocks of rows per task key.

    A larger group is cut into blocks, and every two blocks meet once, so all
    its pairs are compared however large it is, without one task holding it.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = members.join(_large(sizes), group).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.withColumn("task", task).drop(group, "own", "other", "blocks")
    return dealt.repartition("task").sortWithinPartitions("task")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    folder = job_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _large(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the documents for a sort-merge join.

    Spark would broadcast it while its size on disk or in a shuffle is small. In
    the driver's memory it takes many times that size.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark a stored table of a few numbers per row for broadcast if it has at most ``max_rows`` (5 MB)."""
    return F.broadcast(df) if df.count() <= max_rows else _large(df)


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of edges (a, b), a > b: every node but the smallest with its smallest as (a, b).

    Alternates two steps until nothing changes: neighbours larger than a node,
    then those smaller, are attached to the smallest neighbour. No step gathers
    a node's neighbours, so a hub of any size stays spread out.
    """
    edges, before = _stored(edges.distinct(), "links"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(_large(least), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = _stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(_large(least), "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _stored(small.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                    margin: float = 0.17, block: int = 1000) -> DataFrame:
    """Classes of near-duplicate documents: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their shingle sets share ``percent`` or more
    of their union. ``component_id`` is the smallest key reachable over links,
    and ``kept`` marks the document that has it. A null or blank text has no
    shingles and no links. Rows that repeat a key are one document with several
    texts; a row without a key is a component of its own, with a null id.

    A pair at the threshold shares no band with a probability of 5 in a million,
    and ``margin`` is four standard deviations of the estimate.
    """
    least = percent / 100 - margin
    sketch = F.pandas_udf(_sketches, "n long, set_key binary, bands array<long>, signature binary")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = _stored(rows.select("id", sketch("text").alias("s")).select("id", "s.*"), "sketches")
    classes = (sketches.where("n > 0 and id is not null").groupBy("set_key")
               .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")))
    classes = _stored(classes, "classes")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = banded.join(_large(shared), "band").join(_large(classes.select("id", "signature")), "id")
    possible = _in_tasks(members, "band", block).mapInPandas(_possible_links(least), "a long, b long")
    blobs = connected(possible.where("a > b"))

    nodes = _stored(blobs.select(F.col("a").alias("id"), F.col("b").alias("blob")).unionAll(
        blobs.select(F.col("b").alias("id"), F.col("b").alias("blob"))).distinct(), "candidates")
    texts = rows.join(broadcast_if_small(nodes), "id").join(_large(classes.select("id", "signature")), "id")
    found = _in_tasks(texts, "blob", block).mapInPandas(_confirmed_links(least, percent), "a long, b long")
    linked = connected(found.where("a > b")).select(F.col("a").alias("first_id"), F.col("b").alias("root"))

    first = classes.select("set_key", F.col("id").alias("first_id")).join(_large(linked), "first_id", "left").select(
        "set_key", F.coalesce("root", "first_id").alias("component_id"))
    out = sketches.join(_large(first), "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
