"""Intake jobs: landed file lines to numbered, reconciled and validated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.operators import intake as ops
from screenwright.operators import messages as msg
from screenwright.session import job_output
from screenwright.sources.messages import write_messages
from screenwright.sources.tables import Tables
from screenwright.sources.writers import save_table, write_text_parts


def number_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's 0-based position in file order, for files of any size."""
    return ops.line_numbers(Tables(spark, folder).file_lines)


def parse_file_names(spark: SparkSession, folder: str) -> DataFrame:
    """Business, product and tag of every path seen in the lines or the watcher events."""
    t = Tables(spark, folder)
    paths = t.file_lines.select("file_path").unionByName(t.landing_events.select("file_path"))
    return ops.parse_file_names(paths)


def reconcile_file_footers(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Counted records against the declared footer and the width check, per file."""
    t = Tables(spark, folder)
    return ops.reconcile_file_footers(t.file_lines, t.product_config, strict)


def split_file_requests(spark: SparkSession, folder: str, strict: bool = False,
                        out: str | None = None) -> DataFrame:
    """Split registered files of configured products into record events, with all side outputs.

    One numbering pass over the lines is saved as ``checked``; everything
    else reads that table. Under ``out`` (a fresh job folder when not
    given) the job writes:

    - ``records``: the record events, which are returned;
    - ``quarantine``: records of the wrong width, with their numbers and a reason;
    - ``summary``: per request the declared and counted totals, the footer
      check, the records emitted and rejected, and whether emitted plus
      rejected equal counted;
    - ``record_topic``: one keyed JSON message with headers per record;
    - ``status_topic``: one split status event per request.

    In strict mode a failed footer check or an unbalanced request fails the
    job before anything is published.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "split")
    checked = save_table(ops.checked_records(t.file_lines, t.request_registry, t.product_config),
                         f"{root}/checked")
    records = save_table(ops.split_rows(checked), f"{root}/records")
    rejected = save_table(ops.rejected_rows(checked), f"{root}/quarantine")
    reconciled = ops.split_summary(t.file_lines, t.request_registry, t.product_config)
    summary = save_table(ops.split_balance(reconciled, records, rejected), f"{root}/summary")
    if strict:
        failed = summary.where(~F.col("footer_ok") | ~F.col("balanced")).select("file_path").limit(10).collect()
        if failed:
            raise ValueError("split check failed for " + ", ".join(r.file_path for r in failed))
    write_messages(msg.encode_record_messages(records), f"{root}/record_topic")
    write_messages(msg.split_status_messages(summary), f"{root}/status_topic")
    return records


def split_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per registered request of a configured product, the split stage's status event and its counts.

    The counts behind the event: declared (footer), counted (lines between
    header and footer), emitted and rejected records, and whether emitted
    plus rejected equal counted. ``event`` is the status message value the
    split publishes for the request.
    """
    t = Tables(spark, folder)
    checked = ops.checked_records(t.file_lines, t.request_registry, t.product_config)
    counts = ops.split_counts(checked)
    summary = (ops.split_summary(t.file_lines, t.request_registry, t.product_config)
               .drop("emitted", "rejected", "balanced").join(counts, "request_id", "left")
               .withColumn("emitted", F.coalesce("emitted", F.lit(0)).cast("bigint"))
               .withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint"))
               .withColumn("balanced", F.col("emitted") + F.col("rejected") == F.col("counted")))
    return summary.withColumn("event", msg.split_event())


def quarantine_bad_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records of configured files that fail the width check, written to a quarantine table."""
    t = Tables(spark, folder)
    rows = ops.quarantine_bad_records(t.file_lines, t.product_config)
    return save_table(rows, f"{job_output(spark, out, 'quarantine')}/quarantine")


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """First five valid records of each configured file."""
    t = Tables(spark, folder)
    return ops.preview_records(t.file_lines, t.product_config)


def inspect_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header lines checked against file names."""
    return ops.inspect_file_headers(Tables(spark, folder).file_lines)


def lookup_product_config(spark: SparkSession, folder: str) -> DataFrame:
    """Configuration for every (business, product) named by landed files."""
    t = Tables(spark, folder)
    return ops.lookup_product_config(t.file_lines, t.product_config)


def intake_volume_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Files, records, rejects and the largest file per (business, product)."""
    t = Tables(spark, folder)
    return ops.intake_volume_by_product(t.file_lines, t.product_config)


def approx_distinct_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct subjects per business."""
    return ops.approx_distinct_subjects(Tables(spark, folder).file_lines)


def repeat_subjects_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects screened in more than one file."""
    return ops.repeat_subjects_across_files(Tables(spark, folder).file_lines)


def duplicate_file_content(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose records repeat another file's exactly."""
    return ops.duplicate_file_content(Tables(spark, folder).file_lines)


def profile_record_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of the 13 record fields."""
    return ops.profile_record_fields(Tables(spark, folder).file_lines)


def plan_export_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Output file count of each configured request's export."""
    t = Tables(spark, folder)
    return ops.plan_export_batches(t.file_lines, t.request_registry, t.product_config)


def chunk_records_for_screening(spark: SparkSession, folder: str, chunk_size: int = 100,
                                out: str | None = None) -> DataFrame:
    """Records of registered files grouped into chunks, each chunk queued once for a batch screening call.

    Under ``out``: ``chunks`` assigns every record to its chunk (returned);
    ``outbox`` holds one call per chunk, keyed by (request_id, chunk_no),
    with the chunk's records as one JSON payload. A provider client reads
    the outbox and sends each row once; the key makes a re-send detectable.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "chunks")
    recs = ops.named_records(t.file_lines, t.request_registry).select("request_id", "record_number", "raw_text")
    chunked = save_table(ops.chunk_records(recs, chunk_size), f"{root}/chunks")
    save_table(ops.chunk_calls(chunked), f"{root}/outbox", key_cols=["request_id", "chunk_no"])
    return chunked.select("request_id", "record_number", "chunk_no", "chunk_size")


def stage_part_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validated records staged in text part files of at most the split size, one folder per request.

    The staged rows are saved first as ``manifest`` (which record went to
    which part); the text parts are written from it under
    ``parts/request_id=<id>``, one file per part, so no file
    holds more than the request's split size. The manifest is returned.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "stage")
    manifest = save_table(ops.stage_part_rows(t.file_lines, t.request_registry, t.product_config),
                          f"{root}/manifest")
    write_text_parts(manifest.withColumn("line", F.col("raw_text")), f"{root}/parts")
    return manifest.select("request_id", "record_number", "raw_text")


def build_lookup_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keyed registry-and-configuration snapshot per request, saved as a table clustered by request id."""
    t = Tables(spark, folder)
    rows = ops.build_lookup_snapshot(t.request_registry, t.product_config)
    return save_table(rows, f"{job_output(spark, out, 'snapshot')}/snapshot", key_cols=["request_id"])


# The results above stated in DuckDB SQL over the same tables; the tests compare each job with its statement.

FILE_LINE_NUMBERS_SQL = """
SELECT file_path, byte_offset,
       (rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1)::BIGINT AS line_index,
       (count(*) OVER (PARTITION BY file_path))::BIGINT AS line_count
FROM file_lines
"""

FILE_NAME_PARTS_SQL = """
WITH p AS (SELECT DISTINCT file_path FROM (SELECT file_path FROM file_lines UNION ALL SELECT file_path FROM landing_events)),
n AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS file_name FROM p)
SELECT file_path, file_name, regexp_matches(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$') AS matches,
       CASE WHEN regexp_matches(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$') THEN regexp_extract(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) END AS business_id,
       CASE WHEN regexp_matches(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$') THEN regexp_extract(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) END AS product_id,
       CASE WHEN regexp_matches(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$') THEN regexp_extract(file_name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 3) END AS tag
FROM n
"""

FOOTER_RECONCILIATION_SQL = """
WITH l AS (
  SELECT file_path, line, byte_offset,
         rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
f AS (
  SELECT file_path, greatest(max(n) - 2, 0) AS counted, arg_max(line, byte_offset) AS footer,
         CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^([^_]*)_([^_]*)_(.*)[.]txt$')
              THEN regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) END AS b,
         CASE WHEN regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^([^_]*)_([^_]*)_(.*)[.]txt$')
              THEN regexp_extract(regexp_extract(file_path, '([^/]*)$', 1), '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) END AS p
  FROM l GROUP BY file_path),
v AS (
  SELECT l.file_path, count(*) FILTER (WHERE len(string_split(l.line, '|')) = c.field_length) AS ok
  FROM l JOIN f USING (file_path) JOIN product_config c ON c.business_id = f.b AND c.product_id = f.p
  WHERE l.idx BETWEEN 1 AND f.counted GROUP BY l.file_path)
SELECT f.file_path, f.counted::BIGINT AS counted,
       CASE WHEN regexp_matches(trim(footer), '^[0-9]+$') THEN TRY_CAST(trim(footer) AS BIGINT) END AS declared,
       coalesce(CASE WHEN regexp_matches(trim(footer), '^[0-9]+$') THEN TRY_CAST(trim(footer) AS BIGINT) END = f.counted, false) AS footer_ok,
       c.field_length::INTEGER AS field_length,
       CASE WHEN c.field_length IS NOT NULL THEN coalesce(v.ok, 0) END::BIGINT AS valid_records,
       CASE WHEN c.field_length IS NOT NULL THEN f.counted - coalesce(v.ok, 0) END::BIGINT AS rejected_records
FROM f LEFT JOIN product_config c ON c.business_id = f.b AND c.product_id = f.p
LEFT JOIN v USING (file_path)
"""

SPLIT_RECORDS_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines)
SELECT r.request_id, r.business_id, r.product_id, r.file_path, l.idx::BIGINT AS record_number,
       c.field_length::INTEGER AS field_length, greatest(l.n - 2, 0)::BIGINT AS total_records,
       string_split(l.line, '|') AS fields, l.line AS raw_text
FROM request_registry r JOIN product_config c USING (business_id, product_id)
JOIN l ON l.file_path = r.file_path
WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = c.field_length
"""

EXPORT_BATCH_PLAN_SQL = """
WITH n AS (SELECT file_path, count(*) AS lines FROM file_lines GROUP BY file_path)
SELECT r.request_id, greatest(coalesce(n.lines, 0) - 2, 0)::BIGINT AS records,
       c.configuration_split_size::INTEGER AS batch_size,
       greatest(1, ceil(greatest(coalesce(n.lines, 0) - 2, 0) / c.configuration_split_size))::BIGINT AS batches
FROM request_registry r JOIN product_config c USING (business_id, product_id)
LEFT JOIN n USING (file_path)
"""

QUARANTINED_RECORDS_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM file_lines),
cf AS (
  SELECT f.file_path, c.field_length FROM f JOIN product_config c
    ON regexp_matches(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$')
   AND c.business_id = regexp_extract(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1)
   AND c.product_id = regexp_extract(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2))
SELECT l.file_path, l.idx::BIGINT AS record_number, len(string_split(l.line, '|'))::INTEGER AS field_count,
       CASE WHEN l.line = '' THEN 'blank line'
            ELSE 'expected ' || cf.field_length || ' fields, found ' || len(string_split(l.line, '|')) END AS reason,
       l.line
FROM l JOIN cf USING (file_path)
WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) <> cf.field_length
"""

PRODUCT_CONFIG_LOOKUP_SQL = """
WITH n AS (SELECT DISTINCT regexp_extract(file_path, '([^/]*)$', 1) AS name FROM file_lines),
p AS (SELECT DISTINCT regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) AS business_id,
             regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) AS product_id
      FROM n WHERE regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$'))
SELECT p.business_id, p.product_id, c.business_id IS NOT NULL AS found, c.split_size::INTEGER AS split_size,
       c.field_length::INTEGER AS field_length, c.configuration_split_size::INTEGER AS configuration_split_size
FROM p LEFT JOIN product_config c ON c.business_id = p.business_id AND c.product_id = p.product_id
"""

INTAKE_VOLUME_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
f AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name, greatest(max(n) - 2, 0) AS counted
      FROM l GROUP BY file_path),
g AS (SELECT file_path, counted, regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) AS b,
             regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) AS p
      FROM f WHERE regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')),
v AS (SELECT l.file_path, count(*) FILTER (WHERE len(string_split(l.line, '|')) = c.field_length) AS ok
      FROM l JOIN g USING (file_path) JOIN product_config c ON c.business_id = g.b AND c.product_id = g.p
      WHERE l.idx BETWEEN 1 AND g.counted GROUP BY l.file_path),
per_file AS (
  SELECT g.b, g.p, g.counted, c.field_length,
         CASE WHEN c.field_length IS NOT NULL THEN g.counted - coalesce(v.ok, 0) END AS rejected
  FROM g LEFT JOIN product_config c ON c.business_id = g.b AND c.product_id = g.p
  LEFT JOIN v USING (file_path))
SELECT b AS business_id, p AS product_id, count(*)::BIGINT AS files, sum(counted)::BIGINT AS records,
       (CASE WHEN max(field_length) IS NOT NULL THEN sum(rejected) END)::BIGINT AS rejected,
       max(counted)::BIGINT AS largest_file_records,
       CASE WHEN sum(counted) <> 0 THEN max(counted)::DOUBLE / sum(counted) END AS largest_share
FROM per_file GROUP BY 1, 2
"""

FILE_HEADERS_SQL = """
WITH d AS (SELECT DISTINCT file_path, byte_offset, line FROM file_lines),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) AS rn FROM d),
h AS (SELECT file_path, max(line) FILTER (WHERE rn = 1) AS header, max(line) FILTER (WHERE rn = 2) AS first_record
      FROM r WHERE rn <= 2 GROUP BY file_path),
x AS (SELECT *, string_split(header, ',') AS items, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM h),
y AS (SELECT file_path, header, first_record,
             CASE WHEN items[1] = 'BusinessName' THEN items[2] END AS header_business,
             CASE WHEN items[3] = 'ProductName' THEN items[4] END AS header_product,
             CASE WHEN regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')
                  THEN regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) END AS name_business,
             CASE WHEN regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')
                  THEN regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) END AS name_product
      FROM x)
SELECT file_path, header, header_business, header_product, name_business, name_product,
       coalesce(header_business = name_business AND header_product = name_product, false) AS agrees, first_record
FROM y
"""

RECORD_PREVIEW_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
f AS (SELECT DISTINCT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM file_lines),
cf AS (
  SELECT f.file_path, c.field_length FROM f JOIN product_config c
    ON regexp_matches(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$')
   AND c.business_id = regexp_extract(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1)
   AND c.product_id = regexp_extract(f.name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2)),
v AS (SELECT l.file_path, l.idx AS record_number, string_split(l.line, '|') AS fields
      FROM l JOIN cf USING (file_path)
      WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = cf.field_length),
r AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_number) AS k FROM v)
SELECT file_path, record_number::BIGINT AS record_number, fields FROM r WHERE k <= 5
"""

REPEAT_SUBJECTS_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
s AS (SELECT file_path, trim(string_split(line, '|')[6]) AS ssn FROM l
      WHERE idx BETWEEN 1 AND n - 2 AND len(string_split(line, '|')) >= 6)
SELECT ssn, count(DISTINCT file_path)::BIGINT AS files, count(*)::BIGINT AS records, min(file_path) AS first_path
FROM s WHERE ssn <> '' GROUP BY ssn HAVING count(DISTINCT file_path) >= 2
"""

LOOKUP_SNAPSHOT_SQL = """
SELECT r.request_id, map_from_entries(list_filter([
         struct_pack(k := 'business_id', v := r.business_id), struct_pack(k := 'product_id', v := r.product_id),
         struct_pack(k := 'file_path', v := r.file_path), struct_pack(k := 'status', v := r.status),
         struct_pack(k := 'current_step', v := r.current_step),
         struct_pack(k := 'split_size', v := c.split_size::VARCHAR),
         struct_pack(k := 'field_length', v := c.field_length::VARCHAR),
         struct_pack(k := 'configuration_split_size', v := c.configuration_split_size::VARCHAR)],
       lambda e: e.v IS NOT NULL)) AS lookup
FROM request_registry r LEFT JOIN product_config c ON c.business_id = r.business_id AND c.product_id = r.product_id
"""

SCREENING_CHUNKS_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
rec AS (SELECT r.request_id, l.idx AS record_number FROM request_registry r JOIN l ON l.file_path = r.file_path
        WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = 13),
c AS (SELECT *, (rank() OVER (PARTITION BY request_id ORDER BY record_number) - 1) // 100 AS chunk_no FROM rec)
SELECT request_id, record_number::BIGINT AS record_number, chunk_no::BIGINT AS chunk_no,
       (count(*) OVER (PARTITION BY request_id, chunk_no))::BIGINT AS chunk_size
FROM c
"""

STAGED_RECORDS_SQL = """
SELECT request_id, record_number, raw_text FROM (""" + SPLIT_RECORDS_SQL + """)
"""

FIELD_PROFILE_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
r AS (SELECT string_split(line, '|') AS f FROM l WHERE idx BETWEEN 1 AND n - 2 AND len(string_split(line, '|')) = 13),
v AS (SELECT unnest(generate_series(0, 12)) AS position, unnest(f) AS v FROM r),
p AS (SELECT position, count(*) AS n_values, count(*) FILTER (WHERE trim(v) = '') AS n_empty,
             count(*) FILTER (WHERE trim(v) <> v) AS n_padded,
             count(*) FILTER (WHERE strlen(v) <> length(v)) AS n_non_ascii,
             count(*) FILTER (WHERE (position IN (0, 7, 8, 9) AND trim(v) <> '' AND NOT regexp_matches(trim(v), '^[0-9]+$'))
                                 OR (position = 4 AND trim(v) <> ''
                                     AND NOT coalesce(regexp_matches(v, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                                      AND TRY_STRPTIME(v, '%Y-%m-%d') IS NOT NULL, false)))
               AS n_malformed
      FROM v GROUP BY position),
names AS (SELECT unnest(generate_series(0, 12)) AS position,
                 unnest(['id', 'name', 'phone', 'address', 'dob', 'ssn', 'occupation', 'income', 'risk_score',
                         'transaction_amount', 'country', 'email', 'status']) AS field_name)
SELECT names.position::INTEGER AS position, field_name, coalesce(n_values, 0)::BIGINT AS "values",
       coalesce(n_empty, 0)::BIGINT AS empty, coalesce(n_padded, 0)::BIGINT AS padded,
       coalesce(n_non_ascii, 0)::BIGINT AS non_ascii,
       (CASE WHEN names.position IN (0, 4, 7, 8, 9) THEN coalesce(n_malformed, 0) END)::BIGINT AS malformed
FROM names LEFT JOIN p ON p.position = names.position
"""
