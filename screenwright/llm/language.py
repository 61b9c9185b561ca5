"""Language identification by compression.

A text is compressed with one dictionary per language, made of plain text in
that language, and belongs to the language whose dictionary makes it smallest.
When the two smallest sizes are close, the answer is marked as not reliable.
"""

from __future__ import annotations

import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screenwright.session import job_folder

LETTER = regex.compile(r"\p{L}").search


def language_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang",
                          docs_per_language: int = 200, excerpt_chars: int = 500) -> dict[str, bytes]:
    """Dictionary content per language, from a bounded sample of labelled documents.

    Per language, the ``docs_per_language`` distinct texts with the lowest hash
    each give an excerpt of ``excerpt_chars`` characters. Rows without text or
    language teach nothing. Only hashes are ranked, and the ranked ones are
    written first, so that Spark can broadcast them and no text is shuffled.
    """
    labelled = (docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
                .where(F.col("lang").isNotNull() & (F.length("text") > 0)).withColumn("h", F.xxhash64("text")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    picked = (labelled.select("lang", "h").distinct().withColumn("r", rank)
              .where(F.col("r") <= docs_per_language).drop("r"))
    folder = job_folder(docs.sparkSession, "language-sample")
    picked.write.parquet(folder)
    picked = docs.sparkSession.read.parquet(folder)
    rows = (labelled.join(picked, ["lang", "h"]).groupBy("lang", "h")
            .agg(F.min(F.substring("text", 1, excerpt_chars)).alias("text")).collect())
    found: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.h)):
        found.setdefault(row.lang, []).append(row.text)
    return {name: "\n".join(parts).lower().encode() for name, parts in found.items()}


def language_of(spark: SparkSession, dictionaries: dict[str, bytes], level: int = 12,
                chunk_bytes: int = 4096, min_margin: float = 0.02):
    """A function from a text column to a struct ``lang``, ``score`` and ``reliable``.

    Whole texts are compressed in lower case, in chunks, so that a long text is not explained by its own
    beginning rather than by the dictionary. ``score`` is the share of bytes that the best
    language saves against the second best, 0 to 1; below ``min_margin`` the answer is not
    reliable. A null text, or one without letters, gets ``und`` and score 0; so does every
    text when no language was learned. Ties go to the first language in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(sorted(dictionaries.items()))

    @F.pandas_udf("lang string, score double, reliable boolean")
    def classify(texts: pd.Series) -> pd.DataFrame:
        names, coders = [], []
        for name, content in shared.value:
            plain = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            plain.precompute_compress(level=level)
            names.append(name)
            coders.append(zstandard.ZstdCompressor(level=level, dict_data=plain, write_content_size=False,
                                                   write_checksum=False, write_dict_id=False).compress)
        rows = []
        for text in texts:
            if not names or not text or not LETTER(text):
                rows.append(("und", 0.0, False))
                continue
            raw = text.lower().encode()
            chunks = [raw[i:i + chunk_bytes] for i in range(0, len(raw), chunk_bytes)]
            sizes = sorted((sum(len(c(x)) for x in chunks), i) for i, c in enumerate(coders))
            score = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            rows.append((names[sizes[0][1]], score, score >= min_margin))
        return pd.DataFrame(rows, columns=["lang", "score", "reliable"])

    return classify


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, told by the CRC-32 of its key as text; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))
