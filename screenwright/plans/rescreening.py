"""Jobs that check stored screening results and send records again, and the JSON archive of the record topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwright.operators import intake, messages as msg, rescreening
from screenwright.plans import intake as intake_plans, messages as message_plans
from screenwright.session import job_output
from screenwright.sources.messages import MESSAGE_TYPE, stream_table, write_messages
from screenwright.sources.tables import Tables, table_path
from screenwright.sources.writers import next_batch, read_batches, save_table, table_exists, write_batch
from screenwright.streaming import archive
from screenwright.streaming.results import ResultStore, store_batch


def reconcile_screened_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Records lost, altered or invented between client files and screened results.

    Lost and altered records are published again to ``record_topic`` under ``out``.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "reconcile")
    sent = intake.split_file_requests(t.file_lines, t.request_registry, t.product_config)
    found = save_table(rescreening.reconcile_screened_records(sent, t.record_messages), f"{root}/mismatches")
    again = found.where("issue <> 'unexpected'").select("sent.*")
    write_messages(msg.encode_record_messages(again).select("key", "value", "headers"), f"{root}/record_topic")
    return found.drop("sent")


def rescreen_stored_records(spark: SparkSession, folder: str, out: str | None = None,
                            store: str | None = None) -> DataFrame:
    """Stored records with hits to add or to withdraw after a change of the risk list.

    The corrected records are published to ``record_topic`` under ``out`` and go
    into the result store at ``store`` (by default one under ``out``) as the
    records' latest copies. Another run with the same ``out`` knows them and
    finds only later changes.
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "rescreen")
    topic, messages, run = f"{root}/record_topic", t.record_messages, next_batch(spark, f"{root}/changes")
    if table_exists(spark, topic):
        messages = messages.unionByName(spark.read.schema(MESSAGE_TYPE).parquet(topic))
    write_batch(rescreening.rescreen_stored_records(messages, t.risk_list), f"{root}/changes", run)
    changes = read_batches(spark, f"{root}/changes").where(F.col("batch_id") == run).drop("batch_id")
    write_messages(rescreening.rescreened_messages(changes), topic)
    # the store's stream numbers its batches from 0, so that -1 holds the corrections, all of them each time
    store_batch(ResultStore(store or f"{root}/store"), spark.read.schema(MESSAGE_TYPE).parquet(topic), -1)
    return changes.drop("r")


def stream_results_to_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every delivered screened record appended to JSON files by a stream, read back from them.

    Run again with the same ``out``, it archives only new messages.
    """
    root = job_output(spark, out, "archive")
    topic = stream_table(spark, table_path(folder, "record_messages"), MESSAGE_TYPE)
    archive.start_archive(spark, topic, root).awaitTermination()
    return archive.read_archive(spark, root)


# DuckDB statements of the same results, over the tables registered as views by name.

_RAW_TEXT_SQL = """array_to_string(list_transform(
           list_sort(list_transform(
             map_entries(json_transform(json_extract(txt, '$.fileRequest'), '"MAP(VARCHAR, VARCHAR)"')),
             lambda e: struct_pack(n := TRY_CAST(e.key AS BIGINT), k := e.key, v := e.value))),
           lambda e: coalesce(e.v, '')), '|')"""

RECONCILED_RECORDS_SQL = """
WITH s AS (""" + intake_plans.SPLIT_RECORDS_SQL + """),
b AS (SELECT rid, rno, """ + _RAW_TEXT_SQL + """ AS returned_text
      FROM (""" + message_plans._KEPT_RECORDS_SQL + """))
SELECT coalesce(s.request_id, b.rid) AS request_id, coalesce(s.record_number, b.rno) AS record_number,
       CASE WHEN b.rid IS NULL THEN 'missing' WHEN s.request_id IS NULL THEN 'unexpected' ELSE 'altered' END AS issue,
       s.raw_text AS sent_text, b.returned_text
FROM s FULL JOIN b ON b.rid = s.request_id AND b.rno = s.record_number
WHERE b.rid IS NULL OR s.request_id IS NULL OR s.raw_text IS DISTINCT FROM b.returned_text
"""

RESCREENED_RECORDS_SQL = """
WITH h AS (SELECT DISTINCT rid, rno, risk_id FROM (""" + message_plans._HIT_IDS_SQL + """)),
k AS (SELECT rid, rno, lower(trim(regexp_replace(nfc_normalize(
               json_extract_string(txt, '$.fileRequest."1"')), '\\s+', ' ', 'g'))) AS key
      FROM (""" + message_plans._KEPT_RECORDS_SQL + """)),
w AS (SELECT risk_id, lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS key
      FROM risk_list WHERE name IS NOT NULL),
c AS (SELECT rid, rno, risk_id, true AS added
      FROM (SELECT k.rid, k.rno, w.risk_id FROM k JOIN w USING (key) EXCEPT SELECT rid, rno, risk_id FROM h)
      UNION ALL
      SELECT rid, rno, risk_id, false FROM h ANTI JOIN risk_list USING (risk_id))
SELECT rid AS request_id, rno AS record_number,
       coalesce(list_sort(list(risk_id) FILTER (WHERE added)), []) AS new_ids,
       coalesce(list_sort(list(risk_id) FILTER (WHERE NOT added)), []) AS withdrawn_ids
FROM c GROUP BY rid, rno
"""

ARCHIVED_RESULTS_SQL = """
WITH m AS (SELECT topic, "partition", "offset", any_value(rid) AS rid, any_value(rno) AS rno, any_value(txt) AS txt
           FROM (""" + message_plans.SCREENED_COPIES_SQL + """) GROUP BY topic, "partition", "offset"),
r AS (SELECT *, CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                     THEN CAST(json_extract(txt, '$.hits') AS JSON[]) ELSE []::JSON[] END AS hits FROM m),
h AS (SELECT * EXCLUDE (hits), unnest(hits) AS hit, unnest(generate_series(0, len(hits) - 1)) AS hit_index
      FROM r WHERE len(hits) > 0
      UNION ALL
      SELECT * EXCLUDE (hits), NULL, NULL FROM r WHERE len(hits) = 0)
SELECT topic, "partition", "offset", rid AS request_id, json_extract_string(txt, '$.businessId') AS business_id,
       json_extract_string(txt, '$.productId') AS product_id, json_extract_string(txt, '$.filePath') AS file_path,
       rno AS record_number, TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT) AS total_records,
       TRY_CAST(json_extract(txt, '$.valid') AS BOOLEAN) AS valid,
       json_extract_string(txt, '$.errorMessage') AS error_message, """ + _RAW_TEXT_SQL + """ AS raw_text,
       hit_index::INTEGER AS hit_index, json_extract_string(hit, '$.matchId') AS match_id,
       json_extract_string(hit, '$.description') AS description,
       json_extract_string(hit, '$.matchableItemId') AS matchable_item_id,
       CASE WHEN hit_index IS NOT NULL THEN 'risk' END AS decision
FROM h
"""
