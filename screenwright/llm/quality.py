"""Line-first quality cleaning.

Every line is judged by itself: markup and navigation (symbols between the
words), shouting, missing sentence punctuation, and stock phrases of web page
furniture. Lines that fail are removed, and a document is rejected when it
loses too much of its text that way. Document-level measures (length, symbols,
repeated lines and repeated word windows) reject documents that no line rule
would catch, such as one sentence repeated a hundred times.

All work is done inside the row with built-in functions: no shuffle, and a
document costs time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.llm.words import WORD, words

SYMBOLS = r"[#*$%&|<>]"
SENTENCE_MARKS = "[.!?…。]"
#: Stock phrases of web page furniture; they count in short lines only.
BOILERPLATE = (r"(?i)\b(cookie policy|privacy policy|terms of (use|service)|all rights reserved|"
               r"enable javascript|lorem ipsum|click here|sign in|log in|subscribe now|skip to content)\b")


def _measured(line: Column) -> Column:
    """A line with its number of words (told by its blanks), symbols and double exclamation marks."""
    def count(mark: str) -> Column:
        return (F.length(line) - F.length(F.replace(line, F.lit(mark), F.lit("")))) / len(mark)

    return F.struct(line.alias("line"), line.rlike(WORD).alias("full"), (count(" ") + 1).alias("words"),
                    F.regexp_count(line, F.lit(SYMBOLS)).alias("symbols"), count("!!").alias("shouts"))


def _passes(x: Column, max_marks_per_word: float = 0.2, short_line_words: int = 20) -> Column:
    """Whether a measured line is prose. A line without words passes: it only separates paragraphs."""
    furniture = (x["words"] <= short_line_words) & x["line"].rlike(BOILERPLATE)
    prose = (F.greatest(x["symbols"], x["shouts"]) <= x["words"] * max_marks_per_word) \
        & x["line"].rlike(SENTENCE_MARKS) & ~furniture
    return ~x["full"] | prose


def _repeated_window_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows that occur twice or more in the text.

    Window hashes show quickly which texts repeat nothing. The others sort
    their windows as strings, so that equal ones are neighbours. Overlapping
    windows share words: each start adds what the next start leaves uncovered.
    """
    w = F.col("_words")
    starts = F.sequence(F.lit(0), F.size(w) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    df = df.withColumn("_hashes", F.when(F.size(w) >= 3, hashes))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.concat_ws(" ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("g"), i.alias("i"))))
    df = df.withColumn("_windows", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"), windows))
    s = F.col("_windows")
    repeated = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["g"] == x["g"], F.lit(False))
                        | F.coalesce(F.get(s, k + 1)["g"] == x["g"], F.lit(False)))
    df = df.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    p = F.col("_starts")
    covered = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def clean_documents(docs: DataFrame, text: str = "text", min_words: int = 50,
                    max_repeat_share: float = 0.5, max_lost_share: float = 0.3) -> DataFrame:
    """Judge every row of ``docs`` and clean its text line by line.

    Returns the rows of ``docs`` with these columns added in a struct
    ``quality``: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short, or repeating itself),
    ``clean_text`` (the lines that pass), ``n_removed_lines``, ``lost_share``
    (share of the text's characters in removed lines) and ``kept``.

    A null or blank text has no words, hence fails and is not kept; its
    ``clean_text`` is null or the text itself. Repeated rows are judged alike,
    and a column named ``quality`` in the input is replaced.
    """
    raw = F.col(f"`{text}`")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"]).alias("_row")
    df = docs.select(row, raw.alias("_text"), words(raw).alias("_words"),
                     F.transform(F.split(F.coalesce(raw, F.lit("")), "\n"), _measured).alias("_lines"))
    df = _repeated_window_words(df)
    df = df.withColumn("_full", F.filter("_lines", lambda x: x["full"])["line"])
    df = df.withColumn("_good", F.filter("_lines", lambda x: _passes(x))["line"])
    clean = F.when(F.col("_text").isNotNull(), F.array_join("_good", "\n"))
    df = df.withColumn("_clean", clean)
    n_words = F.size("_words").cast("long")
    failed = (n_words < min_words) | (F.col("n_repeat_words") > n_words * max_repeat_share)
    lost = F.coalesce(1 - F.length("_clean") / F.nullif(F.length("_text"), F.lit(0)), F.lit(0.0))
    quality = F.struct(
        n_words.alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.aggregate("_lines", F.lit(0).cast("long"), lambda a, x: a + x["symbols"]).alias("n_symbols"),
        (F.size("_full") - F.size(F.array_distinct("_full"))).cast("long").alias("n_dup_lines"),
        F.col("n_repeat_words"),
        failed.alias("base_failed"),
        F.col("_clean").alias("clean_text"),
        (F.size("_lines") - F.size("_good")).cast("long").alias("n_removed_lines"),
        lost.alias("lost_share"),
        (~failed & (lost <= max_lost_share)).alias("kept"))
    # Exploding a one-element array keeps a caller's filter on the verdict above the computation;
    # pushed down, the filter would repeat the nested expressions for every element.
    return (df.select("_row", F.explode(F.array(quality)).alias("quality"))
            .select("_row.*", "quality"))
