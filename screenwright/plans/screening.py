"""Screening jobs: provider answers, risk details, cases and name screening."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwright.operators import identities, intake, screening
from screenwright.session import job_output
from screenwright.sources.tables import Tables
from screenwright.sources.writers import save_table, write_json_results


def settle_screening_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome per screened record from retried provider calls."""
    return screening.settle_screening_attempts(Tables(spark, folder).screening_responses)


def resolve_risk_details(spark: SparkSession, folder: str) -> DataFrame:
    """Risk details for every id of the settled answers."""
    t = Tables(spark, folder)
    return screening.resolve_risk_details(t.screening_responses, t.risk_list)


def open_screening_cases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Settled answers routed to cases or cleared, in one write.

    The rows are saved partitioned by route, so case rows land under
    ``route=case`` and cleared rows apart under ``route=cleared``.
    """
    t = Tables(spark, folder)
    rows = screening.open_screening_cases(t.screening_responses, t.risk_list)
    return save_table(rows, f"{job_output(spark, out, 'cases')}/routed", partition_cols=["route"])


def screen_and_resolve_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Screened records: named fields, risk details and a hit flag for every registered record.

    Under ``out`` they are saved as the table ``screened`` and written as JSON
    objects, one a line, under ``json/request_id=<id>``.
    """
    t, root = Tables(spark, folder), job_output(spark, out, "screened")
    records = intake.named_records(t.file_lines, t.request_registry)
    saved = save_table(screening.screened_records(records, t.screening_responses, t.risk_list), f"{root}/screened")
    write_json_results(saved.select("request_id", "record_number", screening.screened_record_json().alias("line")), f"{root}/json")
    return saved


def screen_names_against_list(spark: SparkSession, folder: str) -> DataFrame:
    """Exact (normalized) name screening of every registered record."""
    t = Tables(spark, folder)
    records = intake.named_records(t.file_lines, t.request_registry)
    return screening.screen_names(records, t.risk_list)


def fuzzy_name_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Name screening tolerant of spelling, transliteration and name order."""
    t = Tables(spark, folder)
    records = intake.named_records(t.file_lines, t.request_registry)
    return screening.fuzzy_screen_names(records, t.risk_list)


def link_client_identities(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind every registered record, across all clients' files."""
    t = Tables(spark, folder)
    return identities.link_client_identities(intake.named_records(t.file_lines, t.request_registry))


# The results above stated in DuckDB SQL over the same tables; the tests compare each job with its statement.

SETTLED_ATTEMPTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM screening_responses)
SELECT request_id, record_number, count(DISTINCT attempt)::INTEGER AS attempts,
       CASE WHEN count(*) FILTER (WHERE error IS NULL) > 0 THEN 'ok' ELSE 'failed' END AS outcome,
       CASE WHEN count(*) FILTER (WHERE error IS NULL) > 0
            THEN arg_max(risk_ids, (attempt, responded_at)) FILTER (WHERE error IS NULL) END AS risk_ids,
       CASE WHEN count(*) FILTER (WHERE error IS NULL) = 0 THEN arg_max(error, (attempt, responded_at)) END AS error,
       CASE WHEN count(*) FILTER (WHERE error IS NULL) > 0
            THEN arg_max(responded_at, (attempt, responded_at)) FILTER (WHERE error IS NULL)
            ELSE arg_max(responded_at, (attempt, responded_at)) END AS responded_at
FROM r GROUP BY request_id, record_number
"""

CASE_ROUTING_SQL = """
WITH r AS (SELECT DISTINCT * FROM screening_responses),
s AS (
  SELECT request_id, record_number,
         arg_max(risk_ids, (attempt, responded_at)) FILTER (WHERE error IS NULL) AS risk_ids
  FROM r GROUP BY request_id, record_number
  HAVING count(*) FILTER (WHERE error IS NULL) > 0),
e AS (SELECT request_id, record_number, unnest(risk_ids) AS risk_id FROM s),
m AS (SELECT e.request_id, e.record_number, max(coalesce(k.risk_score, 0)) AS top
      FROM e LEFT JOIN risk_list k ON k.risk_id = e.risk_id GROUP BY 1, 2)
SELECT s.request_id, s.record_number,
       CASE WHEN coalesce(len(s.risk_ids), 0) >= 1 THEN 'case' ELSE 'cleared' END AS route,
       coalesce(len(s.risk_ids), 0)::INTEGER AS risk_count,
       (CASE WHEN coalesce(len(s.risk_ids), 0) >= 1 THEN coalesce(m.top, 0) END)::INTEGER AS max_risk_score
FROM s LEFT JOIN m USING (request_id, record_number)
"""

RISK_DETAILS_SQL = """
WITH s AS (""" + SETTLED_ATTEMPTS_SQL + """),
e AS (SELECT request_id, record_number, unnest(risk_ids) AS risk_id,
             unnest(generate_series(0, len(risk_ids) - 1)) AS position
      FROM s WHERE outcome = 'ok' AND len(risk_ids) > 0)
SELECT e.request_id, e.record_number, e.position::INTEGER AS position, e.risk_id::INTEGER AS risk_id,
       k.risk_id IS NOT NULL AS known, k.name, k.nationality, k.reason,
       (CASE WHEN k.risk_id IS NULL THEN 0 ELSE k.risk_score END)::INTEGER AS risk_score
FROM e LEFT JOIN risk_list k ON k.risk_id = e.risk_id
"""

SCREENED_RECORDS_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
rec AS (SELECT r.request_id, l.idx AS record_number, l.file_path, string_split(l.line, '|') AS f
        FROM request_registry r JOIN l ON l.file_path = r.file_path
        WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = 13),
s AS (SELECT * FROM (""" + SETTLED_ATTEMPTS_SQL + """) WHERE outcome = 'ok'),
e AS (SELECT request_id, record_number, unnest(risk_ids) AS risk_id, unnest(generate_series(0, len(risk_ids) - 1)) AS position
      FROM s WHERE len(risk_ids) > 0),
d AS (SELECT e.request_id, e.record_number,
             list({'name': k.name, 'nationality': k.nationality, 'reason': k.reason,
                   'risk_score': (CASE WHEN k.risk_id IS NULL THEN 0 ELSE k.risk_score END)::INTEGER} ORDER BY position) AS risks
      FROM e LEFT JOIN risk_list k ON k.risk_id = e.risk_id GROUP BY 1, 2)
SELECT rec.request_id, rec.record_number::BIGINT AS record_number, regexp_extract(rec.file_path, '[^/]*$') AS file_name,
       13::INTEGER AS field_length,
       {'id': f[1], 'name': f[2], 'phone': f[3], 'address': f[4], 'dob': f[5], 'ssn': f[6], 'occupation': f[7], 'income': f[8],
        'risk_score': f[9], 'transaction_amount': f[10], 'country': f[11], 'email': f[12], 'status': f[13]} AS data,
       CASE WHEN d.risks IS NOT NULL THEN d.risks WHEN s.risk_ids IS NOT NULL THEN [] END AS risks,
       d.risks IS NOT NULL AS hit
FROM rec LEFT JOIN s ON s.request_id = rec.request_id AND s.record_number = rec.record_number
LEFT JOIN d ON d.request_id = rec.request_id AND d.record_number = rec.record_number
"""

NAME_SCREENING_SQL = """
WITH l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
rec AS (SELECT r.request_id, l.idx AS record_number, string_split(l.line, '|')[2] AS nm
        FROM request_registry r JOIN l ON l.file_path = r.file_path
        WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = 13),
k AS (SELECT request_id, record_number,
             lower(trim(regexp_replace(nfc_normalize(nm), '\\s+', ' ', 'g'))) AS key FROM rec),
w AS (SELECT risk_id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS key
      FROM risk_list WHERE name IS NOT NULL),
m AS (SELECT k.request_id, k.record_number, list_sort(list_distinct(list(w.risk_id))) AS ids
      FROM k LEFT JOIN w ON w.key = k.key GROUP BY k.request_id, k.record_number)
SELECT request_id, record_number::BIGINT AS record_number, coalesce(ids, []::INTEGER[])::INTEGER[] AS hit_ids,
       coalesce(len(ids), 0) > 0 AS hit
FROM m
"""

CLIENT_IDENTITIES_SQL = r"""
WITH RECURSIVE l AS (
  SELECT file_path, line, rank() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) AS n
  FROM file_lines),
rec AS (SELECT r.request_id, l.idx AS record_number, string_split(l.line, '|') AS f
        FROM request_registry r JOIN l ON l.file_path = r.file_path
        WHERE l.idx BETWEEN 1 AND l.n - 2 AND len(string_split(l.line, '|')) = 13),
v AS MATERIALIZED (
  SELECT request_id, record_number, row_number() OVER (ORDER BY request_id, record_number) AS i,
         nullif(lower(trim(regexp_replace(nfc_normalize(f[2]), '\s+', ' ', 'g'))), '') AS name,
         nullif(trim(f[5]), '') AS dob, nullif(trim(f[6]), '') AS ssn
  FROM rec),
k AS (SELECT i, 1 AS pair, name AS one, dob AS other FROM v UNION ALL SELECT i, 2, name, ssn FROM v
      UNION ALL SELECT i, 3, dob, ssn FROM v),
e AS MATERIALIZED (
  SELECT i, min(i) OVER (PARTITION BY pair, one, other) AS j FROM k WHERE one IS NOT NULL AND other IS NOT NULL),
b AS MATERIALIZED (SELECT i, j FROM e WHERE i <> j UNION SELECT j, i FROM e WHERE i <> j),
reach AS (SELECT i, i AS root FROM v UNION SELECT b.j, reach.root FROM reach JOIN b ON b.i = reach.i WHERE reach.root < b.j),
p AS (SELECT i, min(root) AS root FROM reach GROUP BY i)
SELECT v.request_id, v.record_number::BIGINT AS record_number, w.request_id || '-' || w.record_number AS person_id,
       (count(*) OVER (PARTITION BY p.root))::BIGINT AS person_records
FROM p JOIN v ON v.i = p.i JOIN v w ON w.i = p.root
"""
