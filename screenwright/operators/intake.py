"""File intake: naming, footers, splitting into records, quarantine and profiling.

All operators take the line table ``(file_path, byte_offset, line)`` and the
small configuration tables. Per-file answers are built from aggregates with
map-side combine wherever possible, so the largest file never has to pass
through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwright.functions.names import file_name, name_matches, name_part
from screenwright.functions.text import RECORD_FIELDS, is_ascii_digits, split_fields, trim_blanks
from screenwright.operators.lines import (
    DEFAULT_BLOCK_BYTES,
    declared_count,
    field_count,
    file_stats,
    number_lines,
    numbered_records,
    record_lines,
)
from screenwright.operators.ranking import rank_in_group

CONFIG_KEY = ["business_id", "product_id"]


def parse_file_names(paths: DataFrame) -> DataFrame:
    """Business, product and tag of each distinct ``file_path``; ``matches`` tells if the name follows the rule."""
    name = file_name(F.col("file_path"))
    return (paths.select("file_path").distinct()
            .select("file_path", name.alias("file_name"),
                    name_matches(name).alias("matches"),
                    name_part(name, 1).alias("business_id"),
                    name_part(name, 2).alias("product_id"),
                    name_part(name, 3).alias("tag")))


def file_pairs(lines: DataFrame) -> DataFrame:
    """Distinct well-named files with their (business_id, product_id)."""
    name = file_name(F.col("file_path"))
    return (lines.select("file_path").distinct()
            .where(name_matches(name))
            .select("file_path", name_part(name, 1).alias("business_id"),
                    name_part(name, 2).alias("product_id")))


def file_reconciliation(lines: DataFrame, product_config: DataFrame) -> DataFrame:
    """Per file: counted, declared and footer_ok, plus field_length, valid and rejected records.

    Valid records are counted without joining the lines to anything: lines
    are counted per (file, field count), and the header and footer, known
    from the per-file aggregate, are taken back out.
    """
    fc = field_count(F.col("line"))
    by_width = lines.groupBy("file_path", fc.alias("fc")).agg(F.count(F.lit(1)).alias("n"))
    stats = file_stats(lines)
    name = file_name(F.col("file_path"))
    config = product_config.select(*CONFIG_KEY, "field_length")
    files = (stats
             .select("file_path", "line_count", "header", "footer",
                     name_part(name, 1).alias("business_id"), name_part(name, 2).alias("product_id"))
             .join(config, CONFIG_KEY, "left"))
    width_counts = by_width.join(files.select("file_path", "field_length"), "file_path") \
        .groupBy("file_path").agg(
            F.sum(F.when(F.col("fc") == F.col("field_length"), F.col("n")).otherwise(0)).alias("width_ok"))
    counted = F.greatest(F.col("line_count") - 2, F.lit(0))
    header_ok = (field_count(F.col("header")) == F.col("field_length")).cast("bigint")
    footer_ok_w = (field_count(F.col("footer")) == F.col("field_length")).cast("bigint")
    valid = F.when(F.col("field_length").isNull(), F.lit(None).cast("bigint")) \
        .when(F.col("line_count") <= 2, F.lit(0).cast("bigint")) \
        .otherwise(F.col("width_ok") - header_ok - footer_ok_w)
    declared = declared_count(F.col("footer"))
    return (files.join(width_counts, "file_path", "left")
            .select("file_path", "business_id", "product_id", "line_count",
                    counted.cast("bigint").alias("counted"),
                    declared.alias("declared"),
                    F.coalesce(declared == counted, F.lit(False)).alias("footer_ok"),
                    F.col("field_length").cast("int").alias("field_length"),
                    valid.cast("bigint").alias("valid_records"))
            .withColumn("rejected_records", F.col("counted") - F.col("valid_records")))


def reconcile_file_footers(lines: DataFrame, product_config: DataFrame, strict: bool = False) -> DataFrame:
    """Compare counted records with the footer's declared count and with width-valid records.

    In strict mode the result raises an error when any file's footer check fails.
    """
    rec = file_reconciliation(lines, product_config).select(
        "file_path", "counted", "declared", "footer_ok", "field_length", "valid_records", "rejected_records")
    if strict:
        rec = rec.withColumn("footer_ok", F.when(
            F.col("footer_ok"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("footer check failed for "), F.col("file_path"))).cast("boolean")))
    return rec


def configured_files(lines: DataFrame, product_config: DataFrame) -> DataFrame:
    """Well-named files whose (business, product) is configured, with the product's settings."""
    return file_pairs(lines).join(
        product_config.select(*CONFIG_KEY, "field_length", "split_size", "configuration_split_size"),
        CONFIG_KEY)


def registered_files(request_registry: DataFrame, product_config: DataFrame | None = None) -> DataFrame:
    """Registry rows as a per-file table, with product settings when ``product_config`` is given."""
    reg = request_registry.select("request_id", "business_id", "product_id", "file_path")
    if product_config is None:
        return reg
    return reg.join(product_config.select(*CONFIG_KEY, "field_length", "split_size",
                                          "configuration_split_size"), CONFIG_KEY)


def checked_records(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame,
                    block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Every record of registered files of configured products, numbered, with its field count.

    One numbering pass serves both the kept records (:func:`split_rows`)
    and the rejected ones (:func:`rejected_rows`).
    """
    files = registered_files(request_registry, product_config) \
        .select("file_path", "request_id", "business_id", "product_id", "field_length")
    return (numbered_records(lines, block_bytes, files)
            .select("request_id", "business_id", "product_id", "file_path",
                    F.col("record_number").cast("bigint").alias("record_number"),
                    F.col("field_length").cast("int").alias("field_length"),
                    F.col("counted").cast("bigint").alias("total_records"),
                    "line", field_count(F.col("line")).cast("int").alias("field_count")))


def split_rows(checked: DataFrame) -> DataFrame:
    """Record events: the checked records with exactly ``field_length`` fields."""
    return (checked.where(F.col("field_count") == F.col("field_length"))
            .select("request_id", "business_id", "product_id", "file_path", "record_number", "field_length",
                    "total_records", split_fields(F.col("line")).alias("fields"), F.col("line").alias("raw_text")))


def reject_reason(line, expected, found):
    """Why a record fails the width check."""
    return F.when(line == "", F.lit("blank line")).otherwise(
        F.format_string("expected %d fields, found %d", expected, found))


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Checked records of the wrong width, keeping their numbers, with a reason."""
    return (checked.where(F.col("field_count") != F.col("field_length"))
            .select("request_id", "file_path", "record_number", "field_count",
                    reject_reason(F.col("line"), F.col("field_length"), F.col("field_count")).alias("reason"),
                    "line"))


def split_file_requests(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame,
                        block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Split registered files of configured products into numbered record events.

    Only records with exactly ``field_length`` fields are kept; the others
    keep their numbers (see :func:`rejected_rows`).
    """
    return split_rows(checked_records(lines, request_registry, product_config, block_bytes))


def split_balance(summary: DataFrame, records: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per request, the split summary with the records actually emitted and rejected.

    ``balanced`` tells whether emitted plus rejected records equal the
    counted total.
    """
    emitted = records.groupBy("request_id").agg(F.count(F.lit(1)).alias("_emitted"))
    dropped = rejected.groupBy("request_id").agg(F.count(F.lit(1)).alias("_rejected"))
    return (summary.drop("emitted", "rejected", "balanced")
            .join(emitted, "request_id", "left").join(dropped, "request_id", "left")
            .withColumn("emitted", F.coalesce("_emitted", F.lit(0)).cast("bigint"))
            .withColumn("rejected", F.coalesce("_rejected", F.lit(0)).cast("bigint"))
            .withColumn("balanced", F.col("emitted") + F.col("rejected") == F.col("counted"))
            .drop("_emitted", "_rejected"))


def split_counts(checked: DataFrame) -> DataFrame:
    """Per request, the checked records kept (``emitted``) and rejected, from one aggregate."""
    ok = F.col("field_count") == F.col("field_length")
    return checked.groupBy("request_id").agg(F.count_if(ok).cast("bigint").alias("emitted"),
                                             F.count_if(~ok).cast("bigint").alias("rejected"))


def split_summary(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame) -> DataFrame:
    """Per registered, configured request: declared, counted, emitted and rejected totals.

    ``balanced`` checks that emitted plus rejected records equal the counted total.
    """
    rec = file_reconciliation(lines, product_config)
    reg = registered_files(request_registry, product_config).select("request_id", "business_id",
                                                                    "product_id", "file_path")
    return (reg.join(rec.drop("business_id", "product_id"), "file_path", "left")
            .select("request_id", "business_id", "product_id", "file_path",
                    F.coalesce("counted", F.lit(0)).cast("bigint").alias("counted"),
                    "declared", F.coalesce("footer_ok", F.lit(False)).alias("footer_ok"),
                    F.coalesce("valid_records", F.lit(0)).cast("bigint").alias("emitted"),
                    F.coalesce("rejected_records", F.lit(0)).cast("bigint").alias("rejected"))
            .withColumn("balanced", F.col("emitted") + F.col("rejected") == F.col("counted")))


def quarantine_bad_records(lines: DataFrame, product_config: DataFrame,
                           block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Records of configured files that fail the width check, with a reason and their numbers."""
    files = configured_files(lines, product_config).select("file_path", "field_length")
    recs = numbered_records(lines, block_bytes, files)
    fc = field_count(F.col("line"))
    reason = reject_reason(F.col("line"), F.col("field_length"), F.col("field_count"))
    return (recs.withColumn("field_count", fc.cast("int"))
            .where(F.col("field_count") != F.col("field_length"))
            .select("file_path", F.col("record_number").cast("bigint").alias("record_number"),
                    "field_count", reason.alias("reason"), "line"))


def preview_records(lines: DataFrame, product_config: DataFrame, per_file: int = 5) -> DataFrame:
    """The first ``per_file`` valid records of each configured file.

    They are picked by offset: ``row_number() <= n`` is planned as a partial group
    limit before the shuffle, so each task forwards at most n rows per file. Only
    the lines before the picked ones are then counted, to number these.
    """
    files = configured_files(lines, product_config).select("file_path", "field_length")
    valid = (record_lines(lines).join(files, "file_path").withColumn("fields", split_fields(F.col("line")))
             .where(F.size("fields") == F.col("field_length")))
    first = Window.partitionBy("file_path").orderBy("byte_offset")
    picked = (valid.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= per_file)
              .select("file_path", "byte_offset", "fields"))
    ends = picked.groupBy("file_path").agg(F.collect_set("byte_offset").alias("_picked"))
    later = F.filter("_picked", lambda x: x > F.col("_offset"))
    numbers = (lines.select("file_path", F.col("byte_offset").alias("_offset")).join(ends, "file_path")
               .where(F.col("_offset") < F.array_max("_picked"))
               .select("file_path", F.explode(later).alias("byte_offset"))
               .groupBy("file_path", "byte_offset").agg(F.count(F.lit(1)).cast("bigint").alias("record_number")))
    return picked.join(numbers, ["file_path", "byte_offset"]).select("file_path", "record_number", "fields")


def inspect_file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header line, checked against the business and product of its name."""
    # Two aggregates with map-side combine keep one line per file and task; nothing is sorted.
    first = lines.groupBy("file_path").agg(F.min_by("line", "byte_offset").alias("header"),
                                           F.min("byte_offset").alias("_start"))
    second = (lines.join(first.select("file_path", "_start"), "file_path").where(F.col("byte_offset") > F.col("_start"))
              .groupBy("file_path").agg(F.min_by("line", "byte_offset").alias("first_record")))
    heads = first.join(second, "file_path", "left")
    items = F.split(F.col("header"), ",", -1)

    def item(i: int):
        return F.try_element_at(items, F.lit(i))

    name = file_name(F.col("file_path"))
    out = heads.select(
        "file_path", "header",
        F.when(item(1) == "BusinessName", item(2)).alias("header_business"),
        F.when(item(3) == "ProductName", item(4)).alias("header_product"),
        name_part(name, 1).alias("name_business"),
        name_part(name, 2).alias("name_product"),
        "first_record")
    agrees = F.coalesce(
        (F.col("header_business") == F.col("name_business"))
        & (F.col("header_product") == F.col("name_product")), F.lit(False))
    return out.select("file_path", "header", "header_business", "header_product",
                      "name_business", "name_product", agrees.alias("agrees"), "first_record")


def lookup_product_config(lines: DataFrame, product_config: DataFrame) -> DataFrame:
    """Configuration of every (business, product) named by landed files, with a found flag."""
    pairs = file_pairs(lines).select(*CONFIG_KEY).distinct()
    cfg = product_config.select(*CONFIG_KEY, "split_size", "field_length", "configuration_split_size",
                                F.lit(True).alias("_found"))
    return (pairs.join(cfg, CONFIG_KEY, "left")
            .select(*CONFIG_KEY, F.coalesce("_found", F.lit(False)).alias("found"),
                    F.col("split_size").cast("int"), F.col("field_length").cast("int"),
                    F.col("configuration_split_size").cast("int")))


def intake_volume_by_product(lines: DataFrame, product_config: DataFrame) -> DataFrame:
    """Files, records, rejected records and the largest file per (business, product)."""
    rec = file_reconciliation(lines, product_config).where(F.col("business_id").isNotNull())
    g = rec.groupBy(*CONFIG_KEY).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("counted").alias("records"),
        F.max("field_length").alias("_fl"),
        F.sum(F.col("counted") - F.col("valid_records")).alias("_rej"),
        F.max("counted").alias("largest_file_records"))
    return g.select(
        *CONFIG_KEY, F.col("files").cast("bigint"), F.col("records").cast("bigint"),
        F.when(F.col("_fl").isNotNull(), F.col("_rej")).cast("bigint").alias("rejected"),
        F.col("largest_file_records").cast("bigint"),
        F.when(F.col("records") != 0, F.col("largest_file_records") / F.col("records"))
        .cast("double").alias("largest_share"))


def _subjects(lines: DataFrame) -> DataFrame:
    """Record lines with their subject (trimmed field 6, the ssn); skips short or empty ones."""
    fields = split_fields(F.col("line"))
    return (record_lines(lines)
            .withColumn("_f", fields)
            .where(F.size("_f") >= 6)
            .withColumn("ssn", trim_blanks(F.col("_f")[5]))
            .where(F.col("ssn") != "")
            .drop("_f"))


def approx_distinct_subjects(lines: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct subjects per business (HyperLogLog++, ``relative_sd`` standard error)."""
    name = file_name(F.col("file_path"))
    subj = _subjects(lines.where(name_matches(name)))
    return (subj.withColumn("business_id", name_part(file_name(F.col("file_path")), 1))
            .groupBy("business_id")
            .agg(F.approx_count_distinct("ssn", relative_sd).cast("bigint").alias("distinct_subjects")))


def repeat_subjects_across_files(lines: DataFrame) -> DataFrame:
    """Subjects whose identifier appears in records of two or more files."""
    return (_subjects(lines).groupBy("ssn").agg(
        F.countDistinct("file_path").alias("files"),
        F.count(F.lit(1)).alias("records"),
        F.min("file_path").alias("first_path"))
        .where(F.col("files") >= 2)
        .select("ssn", F.col("files").cast("bigint"), F.col("records").cast("bigint"), "first_path"))


def duplicate_file_content(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Files whose ordered record lines repeat another file's exactly.

    Each file gets a 128-bit order-sensitive fingerprint (XOR of two 64-bit
    hashes of (record number, line)); files sharing a fingerprint and record
    count are candidates, and every candidate is then compared line by line
    with its group's first path, so the answer is exact.
    """
    recs = numbered_records(lines, block_bytes).select("file_path", "record_number", "line")
    prints = recs.groupBy("file_path").agg(
        F.bit_xor(F.xxhash64(F.col("record_number"), F.col("line"))).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("fingerprint"), F.col("line"), F.col("record_number"))).alias("_h2"),
        F.count(F.lit(1)).alias("record_count"))
    groups = Window.partitionBy("_h1", "_h2", "record_count")
    cands = (prints.withColumn("first_path", F.min("file_path").over(groups))
             .withColumn("_size", F.count(F.lit(1)).over(groups))
             .where(F.col("_size") >= 2))
    members = cands.select("file_path", "first_path", "record_count")
    others = members.where(F.col("file_path") != F.col("first_path"))
    first_lines = recs.select(F.col("file_path").alias("first_path"), "record_number",
                              F.col("line").alias("_first_line"))
    confirmed = (recs.join(others, "file_path")
                 .join(first_lines, ["first_path", "record_number"])
                 .groupBy("file_path", "first_path", "record_count")
                 .agg(F.count_if(F.col("line") == F.col("_first_line")).alias("_same"))
                 .where(F.col("_same") == F.col("record_count"))
                 .select("file_path", "first_path", "record_count"))
    firsts = confirmed.select(F.col("first_path").alias("file_path"), "first_path", "record_count").distinct()
    grouped = confirmed.unionByName(firsts)
    sizes = grouped.groupBy("first_path").agg(F.count(F.lit(1)).alias("group_size"))
    return (grouped.join(sizes, "first_path")
            .select("file_path", "first_path", F.col("group_size").cast("bigint"),
                    F.col("record_count").cast("bigint")))


def profile_record_fields(lines: DataFrame) -> DataFrame:
    """Per field position 0..12: values, empty, padded, non-ASCII and malformed counts.

    Records are lines of every file (header and footer excluded) that split
    into exactly 13 fields.
    """
    recs = record_lines(lines).withColumn("_f", split_fields(F.col("line"))) \
        .where(F.size("_f") == len(RECORD_FIELDS))
    vals = recs.select(F.posexplode("_f").alias("position", "v"))
    t = trim_blanks(F.col("v"))
    numeric = F.col("position").isin(0, 7, 8, 9)
    is_dob = F.col("position") == 4
    real_date = F.col("v").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & \
        F.try_to_date(F.col("v"), "yyyy-MM-dd").isNotNull()
    malformed = (F.when(numeric, (t != "") & ~is_ascii_digits(t))
                 .when(is_dob, (t != "") & ~F.coalesce(real_date, F.lit(False))))
    agg = vals.groupBy("position").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(t == "").alias("empty"),
        F.count_if(t != F.col("v")).alias("padded"),
        F.count_if(F.col("v").rlike(r"[^\x00-\x7F]")).alias("non_ascii"),
        F.count_if(malformed).alias("_malformed"))
    names = F.array(*[F.lit(n) for n in RECORD_FIELDS])
    positions = agg.sparkSession.range(len(RECORD_FIELDS)).select(F.col("id").cast("int").alias("position"))
    return (positions.join(agg, "position", "left")
            .select("position", F.element_at(names, F.col("position") + 1).alias("field_name"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ["values", "empty", "padded", "non_ascii"]],
                    F.when(F.col("position").isin(0, 4, 7, 8, 9),
                           F.coalesce("_malformed", F.lit(0))).cast("bigint").alias("malformed")))


def plan_export_batches(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame) -> DataFrame:
    """Output files per configured request: max(1, ceil(records / configuration_split_size))."""
    counts = lines.groupBy("file_path").agg(F.count(F.lit(1)).alias("_lines"))
    reg = registered_files(request_registry, product_config)
    records = F.greatest(F.coalesce(F.col("_lines"), F.lit(0)) - 2, F.lit(0))
    size = F.col("configuration_split_size")
    return (reg.join(counts, "file_path", "left")
            .select("request_id", records.cast("bigint").alias("records"),
                    size.cast("int").alias("batch_size"))
            .withColumn("batches", F.greatest(
                F.lit(1), F.ceil(F.col("records") / F.col("batch_size"))).cast("bigint")))


def named_records(lines: DataFrame, request_registry: DataFrame, width: int = 13,
                  block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Records of registered files (any product) that split into exactly ``width`` fields."""
    files = registered_files(request_registry).select("file_path", "request_id", "business_id", "product_id")
    return (numbered_records(lines, block_bytes, files)
            .withColumn("fields", split_fields(F.col("line")))
            .where(F.size("fields") == width)
            .select("request_id", "business_id", "product_id", "file_path",
                    F.col("record_number").cast("bigint").alias("record_number"),
                    "fields", F.col("line").alias("raw_text")))


def chunk_records(records: DataFrame, chunk_size: int = 100, bucket_width: int = 1 << 20) -> DataFrame:
    """Number each request's records into chunks of at most ``chunk_size``.

    Ranks come from :func:`rank_in_group`, so a request of any size is ranked
    across many tasks; every chunk but a request's last is full.
    """
    ranked = rank_in_group(records, ["request_id"], "record_number", bucket_width, out_col="_rank")
    chunk = F.floor((F.col("_rank") - 1) / F.lit(chunk_size)).cast("bigint")
    per_chunk = Window.partitionBy("request_id", "chunk_no")
    return (ranked.withColumn("chunk_no", chunk)
            .withColumn("chunk_size", F.count(F.lit(1)).over(per_chunk).cast("bigint"))
            .drop("_rank"))


def chunk_calls(chunked: DataFrame) -> DataFrame:
    """One screening call per chunk: the chunk's records, in record order, as one JSON payload.

    A chunk holds at most the chunk size of records, so gathering one chunk
    into one row stays bounded however large its request is.
    """
    recs = F.array_sort(F.collect_list(F.struct(F.col("record_number").alias("recordNumber"),
                                                F.col("raw_text").alias("rawText"))))
    calls = chunked.groupBy("request_id", "chunk_no").agg(F.count(F.lit(1)).cast("bigint").alias("records"),
                                                          recs.alias("_recs"))
    payload = F.struct(F.col("request_id").alias("requestId"), F.col("chunk_no").alias("chunkNo"),
                       F.col("_recs").alias("records"))
    return calls.select("request_id", "chunk_no", "records", F.to_json(payload).alias("payload"))


def stage_part_rows(lines: DataFrame, request_registry: DataFrame, product_config: DataFrame,
                    block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Validated records with the part they are staged in: at most split_size per part."""
    files = registered_files(request_registry, product_config) \
        .select("file_path", "request_id", "field_length", "split_size")
    recs = numbered_records(lines, block_bytes, files)
    return (recs.where(F.size(split_fields(F.col("line"))) == F.col("field_length"))
            .select("request_id", F.col("record_number").cast("bigint").alias("record_number"),
                    F.col("line").alias("raw_text"),
                    F.floor((F.col("record_number") - 1) / F.col("split_size")).cast("bigint").alias("part_no")))


def insert_missing_products(product_config: DataFrame, proposed: DataFrame) -> DataFrame:
    """Existing configuration unchanged plus proposed rows whose key is absent.

    New ids continue from the largest existing id in (business, product) order.
    """
    cols = ["split_size", "field_length", "configuration_split_size"]
    existing = product_config.select(F.col("id").cast("int"), *CONFIG_KEY, *cols,
                                     F.lit(False).alias("inserted"))
    new = (proposed.select(*CONFIG_KEY, *cols).dropDuplicates(CONFIG_KEY)
           .join(product_config.select(*CONFIG_KEY), CONFIG_KEY, "left_anti")
           .select(F.lit(None).cast("int").alias("id"), *CONFIG_KEY, *cols, F.lit(True).alias("inserted")))
    # Configuration tables are small and fixed in size, so one ordered pass is cheap.
    everything = Window.partitionBy()
    added_order = Window.partitionBy("inserted").orderBy(*CONFIG_KEY)
    merged = existing.unionByName(new)
    new_id = F.coalesce(F.max("id").over(everything), F.lit(0)) + F.row_number().over(added_order)
    return merged.select(
        F.coalesce(F.col("id"), new_id).cast("int").alias("id"), *CONFIG_KEY,
        *[F.col(c).cast("int") for c in cols], "inserted")


def build_lookup_snapshot(request_registry: DataFrame, product_config: DataFrame) -> DataFrame:
    """One keyed row per request: a text map of registry state and product settings."""
    cfg = product_config.select(*CONFIG_KEY, "split_size", "field_length", "configuration_split_size")
    joined = request_registry.join(cfg, CONFIG_KEY, "left")
    keys = ["business_id", "product_id", "file_path", "status", "current_step",
            "split_size", "field_length", "configuration_split_size"]
    pairs = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                              F.array(*[F.col(k).cast("string") for k in keys]))
    return joined.select("request_id", F.map_filter(pairs, lambda k, v: v.isNotNull()).alias("lookup"))


def line_numbers(lines: DataFrame, block_bytes: int = DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Every line's 0-based position in its file and the file's line count."""
    return number_lines(lines.select("file_path", "byte_offset"), block_bytes) \
        .select("file_path", "byte_offset", "line_index", F.col("line_count").cast("bigint"))


def width_valid_counts(lines: DataFrame, width: int) -> DataFrame:
    """Per file: records (lines 1 .. n-2) that split into exactly ``width`` fields.

    Counted from per-(file, field count) aggregates minus the header and
    footer, without joining the lines to anything.
    """
    fc = field_count(F.col("line"))
    per_width = lines.groupBy("file_path").agg(F.count_if(fc == width).alias("_n"))
    stats = file_stats(lines).select(
        "file_path", "line_count",
        (field_count(F.col("header")) == width).cast("bigint").alias("_h"),
        (field_count(F.col("footer")) == width).cast("bigint").alias("_f"))
    valid = F.when(F.col("line_count") <= 2, F.lit(0)).otherwise(F.col("_n") - F.col("_h") - F.col("_f"))
    return stats.join(per_width, "file_path").select("file_path", valid.cast("bigint").alias("valid_records"))
