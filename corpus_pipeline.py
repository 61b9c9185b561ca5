"""From raw documents to token ids: quality rules, line dedup, near-duplicates, decontamination, encoding.

Each stage takes (spark, docs, folder of tables), with ``docs`` in the columns of
``documents``, and its result is written before the next stage reads it, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.llm.bpe import codec, n_tokens
from screenwright.llm.decontaminate import find_leaks
from screenwright.llm.line_dedup import drop_frequent_lines
from screenwright.llm.near_dedup import broadcast_if_small, near_duplicates
from screenwright.llm.quality import clean_documents
from screenwright.llm.queries import benchmark_items, rank_file
from screenwright.session import job_folder
from screenwright.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with the character count of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and failing lines from the others."""
    judged = clean_documents(docs).where("quality.kept")
    return _with_text(judged.withColumn("text", F.col("quality.clean_text")), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on many of its documents."""
    return _with_text(drop_frequent_lines(docs, F.col("source")), docs.columns)


def _stored(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written to the job's shared folder; their size is then known before a join is planned."""
    folder = job_folder(spark, purpose)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _numbered(docs: DataFrame) -> DataFrame:
    """Distinct rows of id and text, with a number ``_key`` that rises with the id (null without an id)."""
    rows = docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.md5("text"))
    return rows.withColumn("_key", F.monotonically_increasing_id()).withColumn(
        "_key", F.when(F.col("doc_id").isNotNull(), F.col("_key")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, that with the smallest id.

    Rows that repeat both id and text are one document too, as are rows without
    an id that repeat their text. Different texts under one id are documents of
    their own.
    """
    columns, key = docs.columns, "doc_id"
    repeated = _stored(spark, docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        docs, key = _stored(spark, _numbered(docs), "numbered"), "_key"
    dropped = near_duplicates(docs, key).where("not kept").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(broadcast_if_small(_stored(spark, dropped, "dropped")), key, "left_anti").select(*columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark."""
    # generated rather than computed in place, so that the filter does not search every text twice
    found = find_leaks(docs, benchmark_items(spark, sf_dir))
    found = found.select("*", F.explode(F.array(F.size("leaks"))).alias("_n_leaks"))
    return found.where("_n_leaks = 0").select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    _, _, both = codec(spark, rank_file())
    encoded = docs.select("doc_id", "lang", "source", "text", both("text").alias("r"))
    exact = F.col("r.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.select("doc_id", "lang", "source", n_tokens(F.col("r.tokens")).alias("n_tokens"), "r.tokens",
                          exact.alias("decodes"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last stage's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = job_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
