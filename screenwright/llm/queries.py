"""Jobs over the corpus tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.llm.bpe import codec, n_tokens
from screenwright.llm.collocations import collocations
from screenwright.llm.decontaminate import find_leaks
from screenwright.llm.language import in_fold, language_dictionaries, language_of
from screenwright.llm.language_model import score_texts
from screenwright.llm.line_dedup import drop_frequent_lines
from screenwright.llm.line_quality import learn_line_field, quality_of
from screenwright.llm.near_dedup import near_duplicates
from screenwright.llm.prefix_trie import prefix_trie, turn_sequences
from screenwright.llm.quality import clean_documents
from screenwright.llm.secrets import find_secrets, span_list
from screenwright.llm.sharding import write_shards
from screenwright.llm.warc import read_archives, write_archives
from screenwright.session import job_folder
from screenwright.sources.tables import read_table


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = clean_documents(read_table(spark, folder, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
             "n_removed_lines", "lost_share"]
    return judged.select("doc_id", *[F.col("quality")[n].alias(n) for n in names])


def site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return drop_frequent_lines(docs, F.col("source"))


def rank_file(tokenizer_dir: str | None = None) -> str:
    """The multilingual rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    _, _, both = codec(spark, rank_file())
    docs = read_table(spark, folder, "documents").select("doc_id", both("text").alias("r"))
    return docs.select("doc_id", n_tokens(F.col("r.tokens")).alias("n_tokens"), F.sha2("r.tokens", 256).alias("ids_sha256"),
                       F.sha2("r.decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    classify = language_of(spark, language_dictionaries(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), classify("text").alias("p"))
            .select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.reliable"))


def document_shards(spark: SparkSession, folder: str, max_bytes: int = 64 << 20) -> DataFrame:
    """Documents written in shards of at most ``max_bytes`` of text; each document's shard, read back."""
    docs = read_table(spark, folder, "documents")
    stored = write_shards(docs, F.col("doc_id"), F.octet_length("text"), max_bytes, job_folder(spark, "shards"))
    return stored.select("doc_id", "shard", F.octet_length("text").alias("text_bytes"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    # one row per document either way; exploding keeps the search from being repeated per output column
    found = found.select("doc_id", F.explode(F.array("secrets")).alias("secrets"))
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a seventh of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 7, 2)
    return score_texts(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lm.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document and whether the document represents it."""
    return near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives, and what the archives say of it when read back."""
    listed = write_archives(read_table(spark, folder, "pages"), job_folder(spark, "archives"))
    return read_archives(spark, listed).select(
        F.col("record").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark's items; the last sentence of an item's text is taken as its answer."""
    last = r"(?s)^(.*[.?!])\s+(\S.*)$"
    items = read_table(spark, folder, "benchmark")
    question, answer = F.regexp_extract("text", last, 1), F.regexp_extract("text", last, 2)
    return items.select("item_id", F.when(question != "", question).otherwise(F.col("text")).alias("question"),
                        answer.alias("answer"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    docs = find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"), benchmark_items(spark, folder))
    return docs.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def conversation_openings(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of conversation openings, once groups of twenty conversations have got common first turns.

    A conversation takes up to three first turns, by the CRC-32 of its id, from
    the first conversation of its group, in place of as many of its own.
    """
    own = turn_sequences(read_table(spark, folder, "conversations"))
    heads = own.where("conv_id % 20 = 0").select(F.col("conv_id").alias("head"), F.slice("turns", 1, 3).alias("first"))
    n = F.crc32(F.col("conv_id").cast("string")) % 4
    joined = own.withColumn("n", n.cast("int")).join(heads, F.expr("conv_id - conv_id % 20") == F.col("head"), "left")
    opening = F.when(F.col("first").isNotNull(), F.slice("first", F.lit(1), F.col("n"))).otherwise(F.slice("turns", 1, 0))
    rest = F.slice("turns", F.col("n") + 1, F.size("turns"))
    return prefix_trie(joined.select("conv_id", F.concat(opening, rest).alias("turns")))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of every language whose words stand together most often."""
    return collocations(read_table(spark, folder, "documents"))


def document_ratings(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Quality of every document as the labels mark it; a fifth of the documents is held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    field = learn_line_field(docs.where(~held_out), labels)
    rated = docs.select("doc_id", held_out.alias("held_out"), quality_of(spark, field).asNondeterministic()("text").alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= least).cast("int"))
