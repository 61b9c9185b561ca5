"""Secret scanning with a trigram inverted index.

Most rules can only match where certain three-character pieces stand. Those
pieces are derived from each rule's regular expression as alternatives of
mandatory sets. The documents' postings for these trigrams are intersected per
alternative, and only documents that pass are searched with the expression.
Rules without mandatory trigrams search every document.
"""

from __future__ import annotations

import re._constants as op
import re._parser as parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.session import job_folder

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the match or one of its groups must be."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Kinds in the order in which spans of equal start are listed.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]+", min_length=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]


def mandatory_trigrams(pattern: str) -> list[set[str]]:
    """Lower-case trigram sets of which every match of ``pattern`` holds at least one whole set.

    An empty set among them means that a match may hold no known trigram.
    """
    def grow(texts: list[str], items) -> list[str]:
        # a text is the literal characters so far; "\0" stands for anything
        for kind, arg in items:
            if kind is op.LITERAL:
                parts = [chr(arg)]
            elif kind is op.SUBPATTERN:
                parts = grow([""], arg[3])
            elif kind is op.BRANCH:
                parts = [t for branch in arg[1] for t in grow([""], branch)]
            elif kind is op.MAX_REPEAT and arg[:2] == (0, 1):
                parts = ["", *grow([""], arg[2])]
            elif kind is op.MAX_REPEAT and arg[0] > 0:
                parts = [t + "\0" + t if arg[1] > 1 else t for t in grow([""], arg[2])]
            elif kind is op.IN and len(arg) <= 5 and all(k is op.LITERAL for k, _ in arg):
                parts = [chr(c) for _, c in arg]
            else:
                parts = ["\0"]
            if len(texts) * len(parts) > MAX_ALTERNATIVES:
                parts = ["\0"]
            texts = [t + p for t in texts for p in parts]
        return texts

    found = {frozenset(t[i:i + 3] for i in range(len(t) - 2) if "\0" not in t[i:i + 3])
             for t in (x.lower() for x in grow([""], parser.parse(pattern)))}
    return [set(s) for s in sorted(found, key=sorted) if not any(o < s for o in found)]


def candidates(docs: DataFrame, key: str, text: str, rules: list[Rule]) -> DataFrame:
    """Documents that may match: ``key`` and ``kinds``, by intersecting trigram postings.

    The index holds the trigrams that the rules ask for. A posting is a row, so
    a frequent trigram is spread over many tasks like any other data.
    """
    queries = [(r.kind, n, g, len(s)) for r in rules for n, s in enumerate(mandatory_trigrams(r.pattern)) for g in sorted(s)]
    lower = docs.select(F.col(key).alias("key"), F.lower(text).alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g))
                                        for g in sorted({q[2] for q in queries})]))
    postings = lower.select("key", F.explode(present).alias("trigram"))
    asked = docs.sparkSession.createDataFrame(queries, "kind string, alternative int, trigram string, needed int")
    return (postings.distinct().join(asked, "trigram").groupBy("key", "kind", "alternative", "needed")
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == F.col("needed"))
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule, leftmost first and not overlapping, as (start, order, kind, end).

    Matches and the text between them alternate, so their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    tested = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length) if rule.group else sizes
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>").alias("found"))

    def add(state: Column, x: Column) -> Column:
        begin = state["end"] + x["gap"]
        end = begin + x["size"]
        span = F.struct(begin.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("end"), F.when(x["tested"] >= rule.min_length, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    matches = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(sizes)).alias("gap"), sizes.alias("size"), tested.alias("tested"))
    return F.aggregate(matches, start, add, lambda s: s["found"])


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to every row: an array of (start, rank, kind, end) ordered by start, then by rule.

    Positions count code points, and the end is exclusive. A null or empty text
    has no secrets. Keys may repeat or be null: rows of one key share their
    candidate kinds, which only costs a search. A column ``secrets`` in the
    input is replaced.

    The candidates are written first, so Spark broadcasts them only when small.
    """
    spark = docs.sparkSession
    indexed = [r for r in rules if all(mandatory_trigrams(r.pattern))]
    folder = job_folder(spark, "secret-candidates")
    candidates(docs, key, text, indexed).write.parquet(folder)
    listed = spark.read.parquet(folder).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))

    columns = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col(f"`{key}`").alias("_id"))
    joined = rows.join(listed, F.col("_id").eqNullSafe(F.col("_key")), "left")
    raw = F.coalesce(F.col("_row")[text], F.lit(""))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    found = []
    for order, rule in enumerate(rules):
        scan = F.array_contains("_kinds", rule.kind) if rule in indexed else raw.rlike(
            f"{rule.pattern[:-1]}{{{rule.min_length},}}" if rule.group == 0 and rule.pattern.endswith("]+") else rule.pattern)
        found.append(F.when(scan, _spans(raw, rule, order)).otherwise(none))
    return joined.select("_row.*", F.sort_array(F.concat(*found)).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """Secrets as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
