"""Tracking jobs: landing folder, registry, status events and request timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.functions.times import utc_text
from screenwright.operators import landing, status
from screenwright.operators.ranking import numbered
from screenwright.plans import intake as intake_plans
from screenwright.plans import messages as message_plans
from screenwright.session import job_output
from screenwright.sources.messages import write_messages
from screenwright.sources.tables import Tables
from screenwright.sources.writers import save_table

REGISTRY_COLUMNS = ["id", "business_id", "product_id", "file_path", "request_id", "status", "current_step"]


def discover_landed_files(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Readable text files present in the landing folder."""
    return landing.discover_landed_files(Tables(spark, folder).landing_events, as_of)


def filter_settled_files(spark: SparkSession, folder: str, as_of=None,
                         quiet_seconds: int = landing.DEFAULT_QUIET_SECONDS) -> DataFrame:
    """Landed files whose last change is older than the quiet period."""
    return landing.filter_settled_files(Tables(spark, folder).landing_events, as_of, quiet_seconds)


def admit_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """File events of files not registered yet."""
    t = Tables(spark, folder)
    return landing.admit_new_files(t.landing_events, t.request_registry)


def register_landed_files(spark: SparkSession, folder: str, as_of=None,
                          quiet_seconds: int = landing.DEFAULT_QUIET_SECONDS,
                          registry: str | None = None, out: str | None = None) -> DataFrame:
    """New screening requests for settled, well-named, unregistered files.

    Writes under ``out``: ``requests`` (admitted and rejected files, the
    rejected ones with their reason; returned) and ``file_events`` (one
    create event per admitted file, keyed by event type). Admitted requests
    are appended with status INITIALIZED to the ``registry`` table (by
    default ``registry_additions`` under the job folder), with ids following
    the largest id already registered.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "register")
    rows = save_table(landing.register_landed_files(t.landing_events, t.request_registry, t.product_config,
                                                    as_of, quiet_seconds), f"{root}/requests")
    admitted = rows.where(F.col("status") == "INITIALIZED")
    last_id = t.request_registry.agg(F.max("id")).first()[0] or 0
    additions = (numbered(admitted, "file_path", f"{root}/ordered")
                 .select((F.lit(last_id) + F.col("position")).cast("bigint").alias("id"),
                         "business_id", "product_id", "file_path", "request_id", "status",
                         F.lit(None).cast("string").alias("current_step")))
    additions.write.mode("append").parquet(registry or f"{root}/registry_additions")
    event = F.struct("business_id", "product_id", "file_path", "request_id",
                     utc_text(F.col("modified_at")).alias("timestamp"),
                     F.lit(landing.CREATE).alias("event_type"))
    write_messages(admitted.select(F.encode(F.lit(landing.CREATE), "UTF-8").alias("key"),
                                   F.encode(F.to_json(event), "UTF-8").alias("value")), f"{root}/file_events")
    return rows


def landing_file_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Odd landing paths: grown, deleted, repeated, hidden, empty or badly named."""
    return landing.landing_file_anomalies(Tables(spark, folder).landing_events)


def apply_status_events(spark: SparkSession, folder: str) -> DataFrame:
    """Current status and step of each request, and whether its export is due."""
    t = Tables(spark, folder)
    return status.folded_status(t.status_messages, t.request_registry)


def update_request_registry(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The registry after merging each request's decided status, saved as the registry's next version.

    Parquet files are immutable, so "in place" is a rewrite: the merged
    registry (same rows, same ids, none inserted) is written as a new table
    under ``out`` and returned; readers switch to it once it is complete.
    """
    t = Tables(spark, folder)
    merged = status.update_request_registry(t.request_registry, t.status_messages)
    return save_table(merged, f"{job_output(spark, out, 'registry')}/registry", key_cols=["id"])


def lookup_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Registry fields for request ids seen on the status topic."""
    t = Tables(spark, folder)
    return status.lookup_request_status(t.status_messages, t.request_registry)


def status_sequence_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose status events repeat, regress or disagree."""
    return status.status_sequence_anomalies(Tables(spark, folder).status_messages)


def request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Landing, split, last screening and export times per request."""
    t = Tables(spark, folder)
    return status.request_timeline(t.request_registry, t.landing_events, t.status_messages,
                                   t.record_messages).drop("business_id")


def export_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate landing-to-export percentiles per business."""
    t = Tables(spark, folder)
    return status.export_latency_percentiles(
        status.request_timeline(t.request_registry, t.landing_events, t.status_messages))


def stuck_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Registered requests that cannot or did not complete, with the reason."""
    t = Tables(spark, folder)
    return status.stuck_requests(t.request_registry, t.product_config, t.file_lines, t.record_messages)


# The results above stated in DuckDB SQL over the same tables; the tests compare each job with its statement.

REQUEST_STATUS_LOOKUP_SQL = """
WITH i AS (SELECT DISTINCT TRY(decode(key)) AS request_id FROM status_messages WHERE key IS NOT NULL)
SELECT i.request_id, r.request_id IS NOT NULL AS found, r.business_id, r.product_id, r.file_path, r.status,
       r.current_step
FROM i LEFT JOIN request_registry r ON r.request_id = i.request_id
"""

NEW_FILE_EVENTS_SQL = """
WITH e AS (SELECT file_path, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_events
           WHERE event_type = 'ENTRY_CREATE'),
f AS (SELECT DISTINCT regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) AS business_id,
             regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) AS product_id, file_path
      FROM e WHERE regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$'))
SELECT business_id, product_id, file_path FROM f
WHERE NOT EXISTS (SELECT 1 FROM request_registry r
                  WHERE r.business_id = f.business_id AND r.product_id = f.product_id AND r.file_path = f.file_path)
"""

LANDED_FILES_SQL = """
WITH e AS (SELECT DISTINCT * FROM landing_events
           WHERE observed_at <= (SELECT max(observed_at) FROM landing_events)),
p AS (
  SELECT file_path,
         arg_max(event_type = 'ENTRY_DELETE', (observed_at, (event_type = 'ENTRY_DELETE')::INTEGER)) AS deleted_last,
         arg_max(struct_pack(m := modified_at, s := size_bytes), (observed_at, modified_at, size_bytes))
           FILTER (WHERE event_type <> 'ENTRY_DELETE') AS latest
  FROM e GROUP BY file_path),
n AS (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS file_name FROM p WHERE NOT deleted_last)
SELECT file_path, file_name, latest.m AS modified_at, latest.s AS size_bytes FROM n
WHERE suffix(file_name, '.txt') AND NOT starts_with(file_name, '_') AND NOT starts_with(file_name, '.')
"""

SETTLED_FILES_SQL = """
WITH e AS (SELECT * FROM landing_events WHERE observed_at <= (SELECT max(observed_at) FROM landing_events)),
p AS (
  SELECT file_path,
         arg_max(event_type = 'ENTRY_DELETE', (observed_at, (event_type = 'ENTRY_DELETE')::INTEGER)) AS deleted_last,
         max(modified_at) FILTER (WHERE event_type <> 'ENTRY_DELETE') AS last_modified,
         arg_max(size_bytes, (modified_at, size_bytes))
           FILTER (WHERE event_type <> 'ENTRY_DELETE' AND modified_at IS NOT NULL) AS last_size
  FROM e GROUP BY file_path)
SELECT file_path, last_modified, last_size FROM p
WHERE NOT deleted_last AND last_modified <= (SELECT max(observed_at) FROM landing_events) - INTERVAL 60 SECOND
"""

NEW_REQUESTS_SQL = """
WITH e AS (SELECT * FROM landing_events WHERE observed_at <= (SELECT max(observed_at) FROM landing_events)),
p AS (SELECT file_path,
             arg_max(event_type = 'ENTRY_DELETE', (observed_at, (event_type = 'ENTRY_DELETE')::INTEGER)) AS deleted_last,
             max(modified_at) FILTER (WHERE event_type <> 'ENTRY_DELETE') AS modified_at
      FROM e GROUP BY file_path),
n AS (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM p
      WHERE NOT deleted_last AND modified_at <= (SELECT max(observed_at) FROM landing_events) - INTERVAL 60 SECOND),
m AS (SELECT *, regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) AS business_id,
             regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) AS product_id
      FROM n WHERE regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')),
c AS (SELECT DISTINCT business_id, product_id FROM product_config)
SELECT md5(m.name) AS request_id, m.business_id, m.product_id, m.file_path, m.modified_at,
       CASE WHEN c.business_id IS NOT NULL THEN 'INITIALIZED' ELSE 'REJECTED' END AS status,
       CASE WHEN c.business_id IS NULL THEN 'unknown product' END AS reason
FROM m LEFT JOIN c ON c.business_id = m.business_id AND c.product_id = m.product_id
WHERE m.file_path NOT IN (SELECT file_path FROM request_registry WHERE file_path IS NOT NULL)
"""

STUCK_REQUESTS_SQL = """
WITH rec AS (""" + intake_plans.FOOTER_RECONCILIATION_SQL + """),
prog AS (""" + message_plans.REQUEST_PROGRESS_SQL + """),
c AS (SELECT DISTINCT business_id, product_id FROM product_config),
x AS (SELECT r.request_id, r.file_path, c.business_id IS NOT NULL AS configured, rec.file_path IS NOT NULL AS has_lines,
             coalesce(rec.counted, 0) AS counted, rec.declared, rec.valid_records, coalesce(prog.processed, 0) AS processed
      FROM request_registry r
      LEFT JOIN c ON c.business_id = r.business_id AND c.product_id = r.product_id
      LEFT JOIN rec ON rec.file_path = r.file_path
      LEFT JOIN prog ON prog.request_id = r.request_id),
y AS (SELECT *, CASE WHEN NOT configured THEN 'unknown product' WHEN NOT has_lines THEN 'no lines'
                     WHEN declared IS NULL THEN 'footer unreadable' WHEN counted > 0 AND processed = 0 THEN 'not screened'
                     WHEN valid_records < counted THEN 'rejected records'
                     WHEN processed < valid_records THEN 'partly screened' END AS reason
      FROM x)
SELECT request_id, file_path, reason, counted::BIGINT AS counted, valid_records::BIGINT AS valid_records,
       processed::BIGINT AS processed
FROM y WHERE reason IS NOT NULL
"""

STATUS_FOLD_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM status_messages),
j0 AS (SELECT *, TRY(decode(value)) AS txt FROM d),
j AS (SELECT * FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                                    ELSE false END AS ok FROM j0) WHERE ok),
ev AS (SELECT json_extract_string(txt, '$.requestId') AS request_id,
              CASE lower(json_extract_string(txt, '$.source')) WHEN 'readandsplitfilerequest' THEN 0
                   WHEN 'sparkoutputfilewriter' THEN 2 ELSE 1 END AS stage,
              TRY_CAST(json_extract(txt, '$.totalRecordsProcessed') AS BIGINT) AS processed,
              TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT) AS total_records,
              json_extract_string(txt, '$.source') AS source, "timestamp", "partition", "offset"
       FROM j WHERE json_extract_string(txt, '$.requestId') IS NOT NULL),
last AS (SELECT request_id,
                arg_max(struct_pack(stage := stage, processed := processed, total_records := total_records,
                                    source := source),
                        (stage, coalesce(processed, -9223372036854775808), "timestamp", "partition", "offset")) AS e
         FROM ev GROUP BY request_id)
SELECT l.request_id, r.business_id, r.product_id,
       CASE WHEN e.stage = 2 THEN 'COMPLETED' WHEN e.stage = 0 AND e.total_records = 0 THEN 'COMPLETED'
            ELSE 'IN_PROGRESS' END AS status,
       CASE WHEN e.stage = 2 THEN 'BATCHFILE GENERATED - ' || concat_ws('/', 'outputs', r.business_id, r.product_id, l.request_id)
            WHEN e.stage = 0 AND e.total_records = 0 THEN NULL
            WHEN e.stage = 1 AND coalesce(e.processed = e.total_records, false) THEN 'SparkOutputFileWriter - INITIALIZED'
            WHEN e.stage = 1 THEN coalesce(e.source, 'null') || ' - ' || coalesce(CAST(e.processed AS VARCHAR), 'null')
                                  || '/' || coalesce(CAST(e.total_records AS VARCHAR), 'null')
            ELSE e.source END AS current_step,
       e.processed AS processed, e.total_records AS total_records,
       coalesce(e.stage = 1 AND e.processed = e.total_records, false) AS export_due
FROM last l JOIN request_registry r ON r.request_id = l.request_id
"""

REGISTRY_MERGE_SQL = """
WITH f AS (""" + STATUS_FOLD_SQL + """)
SELECT r.id::BIGINT AS id, r.business_id, r.product_id, r.file_path, r.request_id,
       CASE WHEN f.request_id IS NOT NULL THEN f.status ELSE r.status END AS status,
       CASE WHEN f.request_id IS NOT NULL THEN f.current_step ELSE r.current_step END AS current_step
FROM request_registry r LEFT JOIN f ON f.request_id = r.request_id
"""

REQUEST_TURNAROUND_SQL = """
WITH st AS (""" + message_plans.STATUS_EVENTS_SQL + """),
sp AS (SELECT request_id, min("timestamp") FILTER (WHERE stage = 0) AS split_at,
              min("timestamp") FILTER (WHERE stage = 2) AS exported_at
       FROM st GROUP BY request_id),
la AS (SELECT file_path, max(modified_at) AS landed_at FROM landing_events GROUP BY file_path),
ls AS (SELECT rid, max("timestamp") AS last_screened_at FROM (""" + message_plans.SCREENED_COPIES_SQL + """) GROUP BY rid)
SELECT r.request_id, la.landed_at, sp.split_at, ls.last_screened_at, sp.exported_at,
       (epoch_us(sp.exported_at) - epoch_us(la.landed_at)) / 60000000.0 AS minutes_to_export
FROM request_registry r LEFT JOIN la ON la.file_path = r.file_path
LEFT JOIN sp ON sp.request_id = r.request_id LEFT JOIN ls ON ls.rid = r.request_id
"""

LANDING_ANOMALIES_SQL = """
WITH e AS (SELECT *, regexp_extract(file_path, '([^/]*)$', 1) AS name FROM landing_events),
f AS (SELECT file_path, any_value(name) AS name, count(DISTINCT size_bytes) >= 2 AS grew,
             bool_or(event_type = 'ENTRY_DELETE') AS deleted,
             arg_max(size_bytes, (observed_at, modified_at, size_bytes)) FILTER (WHERE event_type <> 'ENTRY_DELETE')
               AS last_size
      FROM e GROUP BY file_path),
rep AS (SELECT DISTINCT file_path FROM (
          SELECT file_path, event_type, modified_at, size_bytes, observed_at, count(*) AS n
          FROM landing_events GROUP BY ALL) WHERE n >= 2),
g AS (SELECT *, starts_with(name, '_') OR starts_with(name, '.') OR suffix(name, '.part') AS hidden FROM f)
SELECT file_path, 'grew_after_create' AS anomaly FROM g WHERE grew
UNION ALL SELECT file_path, 'deleted' FROM g WHERE deleted
UNION ALL SELECT file_path, 'repeated_event' FROM rep
UNION ALL SELECT file_path, 'hidden_or_partial' FROM g WHERE hidden
UNION ALL SELECT file_path, 'empty' FROM g WHERE last_size = 0
UNION ALL SELECT file_path, 'bad_name' FROM g WHERE NOT hidden AND NOT regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')
"""

STATUS_SEQUENCE_ANOMALIES_SQL = """
WITH st AS (""" + message_plans.STATUS_EVENTS_SQL + """),
o AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY "timestamp", "partition", "offset") AS seq FROM st),
fx AS (SELECT request_id, min(seq) FILTER (WHERE stage = 2) AS first_export FROM o GROUP BY request_id),
dec AS (SELECT *, max(processed) OVER (PARTITION BY request_id ORDER BY seq
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
        FROM o WHERE stage = 1)
SELECT request_id, 'export_repeated' AS anomaly FROM o GROUP BY request_id HAVING count(*) FILTER (WHERE stage = 2) >= 2
UNION ALL
SELECT DISTINCT o.request_id, 'progress_after_export' FROM o JOIN fx ON fx.request_id = o.request_id
WHERE o.stage = 1 AND o.seq > fx.first_export
UNION ALL
SELECT DISTINCT request_id, 'progress_decreased' FROM dec WHERE processed < prev_max
UNION ALL
SELECT DISTINCT s0.request_id, 'totals_differ' FROM o s0 JOIN o s1
  ON s0.request_id = s1.request_id AND s0.stage = 0 AND s1.stage = 1
WHERE s0.total_records <> s1.total_records
UNION ALL
SELECT DISTINCT request_id, 'source_case' FROM o
WHERE lower(source) IN ('readandsplitfilerequest', 'sparkstreamingstatenotifier', 'sparkoutputfilewriter')
  AND source NOT IN ('ReadAndSplitFileRequest', 'SparkStreamingStateNotifier', 'SparkOutputFileWriter')
"""
