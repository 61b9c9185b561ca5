"""A landing folder screened in one run, from client files to exported result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.operators.landed import REQUEST_COLUMNS, landed_records, landed_requests, screened_rows
from screenwright.operators.status import output_folder
from screenwright.session import job_output
from screenwright.sources.tables import Tables
from screenwright.sources.writers import export_csv_batches, next_batch, read_batches, write_batch

PARTITION_COPIES = {"p_business": "business_id", "p_product": "product_id", "p_request": "request_id"}
RECORDS_PER_FILE = 100_000


def screen_landed_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Screen all landed files that no earlier run with the same ``out`` has screened; returns the stored rows of all runs.

    Under ``out``: ``file_report`` (every file with its declared and counted
    records), ``quarantine`` (records of the wrong width, with a reason),
    ``results`` (partitioned by business, product and request), ``export`` (CSV
    batches of the product's size) and ``registry`` (each request with its
    status). The registry is written last, and a file in it is done. A run that
    broke off is repeated under its old number and replaces what it had written.
    """
    t, root = Tables(spark, folder), job_output(spark, out, "landed")
    registry = f"{root}/registry"
    run = next_batch(spark, registry)
    requests = landed_requests(t.file_lines, t.request_registry, t.product_config)
    if run:
        requests = requests.join(read_batches(spark, registry).select("file_path"), "file_path", "left_anti")
    write_batch(requests, f"{root}/file_report", run)
    requests = read_batches(spark, f"{root}/file_report").where(F.col("batch_id") == run).drop("batch_id")
    if not requests.isEmpty():
        write_batch(landed_records(t.file_lines, requests), f"{root}/records", run)
        records = read_batches(spark, f"{root}/records").where(F.col("batch_id") == run).drop("batch_id")
        write_batch(records.where("reason is not null").drop("configuration_split_size"), f"{root}/quarantine", run)
        rows = screened_rows(records.where("reason is null"), t.risk_list)
        write_batch(rows.select("*", *[F.col(c).alias(p) for p, c in PARTITION_COPIES.items()]), f"{root}/results", run,
                    list(PARTITION_COPIES), spread=[F.floor(F.col("record_number") / RECORDS_PER_FILE)])
        stored = _stored_rows(spark, root).where(F.col("batch_id") == run)
        size = F.coalesce("configuration_split_size", F.col("total_records"))
        batch_no = F.floor((F.col("record_number") - 1) / size).cast("int")
        export_csv_batches(stored.drop("batch_id", *PARTITION_COPIES).withColumn("batch_no", batch_no)
                           .drop("configuration_split_size"), f"{root}/export")
        path = output_folder(F.col("business_id"), F.col("product_id"), F.col("request_id"))
        write_batch(requests.select(*REQUEST_COLUMNS, F.lit("COMPLETED").alias("status"), F.when(
            F.col("total_records") > 0, F.concat(F.lit("BATCHFILE GENERATED - "), path)).alias("current_step")), registry, run)
    return _stored_rows(spark, root).drop("batch_id", "configuration_split_size", *PARTITION_COPIES)


def _stored_rows(spark: SparkSession, root: str) -> DataFrame:
    schema = ("request_id string, business_id string, product_id string, file_path string, record_number long, "
              "total_records long, raw_text string, hit_index int, risk_id int, risk_name string, risk_score int, "
              "decision string, configuration_split_size int, p_business string, p_product string, p_request string, batch_id long")
    return read_batches(spark, f"{root}/results", schema)


# The result above stated in DuckDB SQL over the same tables; the tests compare the job with it.

LANDED_RESULTS_SQL = r"""
WITH l AS (
  SELECT file_path, line, row_number() OVER (PARTITION BY file_path ORDER BY byte_offset) - 1 AS idx,
         count(*) OVER (PARTITION BY file_path) - 2 AS total
  FROM (SELECT DISTINCT * FROM file_lines)),
f AS (SELECT file_path, regexp_extract(file_path, '[^/]*$') AS name FROM file_lines GROUP BY file_path),
p AS (SELECT file_path, name, regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 1) AS business_id,
             regexp_extract(name, '^([^_]*)_([^_]*)_(.*)[.]txt$', 2) AS product_id
      FROM f WHERE regexp_matches(name, '^([^_]*)_([^_]*)_(.*)[.]txt$')),
c AS (SELECT business_id, product_id, arg_min(field_length, id) AS width FROM product_config GROUP BY 1, 2),
g AS (SELECT file_path, arg_min(request_id, id) AS request_id FROM request_registry GROUP BY 1),
rec AS (SELECT coalesce(g.request_id, md5(p.name)) AS request_id, p.business_id, p.product_id, p.file_path,
               l.idx AS record_number, l.total AS total_records, l.line AS raw_text,
               lower(trim(regexp_replace(nfc_normalize(string_split(l.line, '|')[2]), '\s+', ' ', 'g'))) AS key
        FROM p JOIN c USING (business_id, product_id) JOIN l ON l.file_path = p.file_path
        LEFT JOIN g ON g.file_path = p.file_path
        WHERE l.idx BETWEEN 1 AND l.total AND len(string_split(l.line, '|')) = c.width),
w AS (SELECT risk_id, name, risk_score, lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g'))) AS key,
             row_number() OVER (PARTITION BY lower(trim(regexp_replace(nfc_normalize(name), '\s+', ' ', 'g')))
                                ORDER BY risk_id) - 1 AS hit_index
      FROM risk_list WHERE name IS NOT NULL)
SELECT request_id, business_id, product_id, file_path, record_number::BIGINT AS record_number,
       total_records::BIGINT AS total_records, raw_text, hit_index::INTEGER AS hit_index, risk_id::INTEGER AS risk_id,
       w.name AS risk_name, risk_score::INTEGER AS risk_score, CASE WHEN risk_id IS NOT NULL THEN 'risk' END AS decision
FROM rec LEFT JOIN w USING (key)
"""
