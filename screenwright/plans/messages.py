"""Jobs over the record and status topics (read as tables of messages)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwright.operators import intake, messages as msg, results
from screenwright.session import job_output
from screenwright.sources.messages import MESSAGE_TYPE, stream_table, write_messages
from screenwright.sources.named_files import write_named_files
from screenwright.sources.tables import Tables, table_path
from screenwright.sources.writers import save_table
from screenwright.streaming import results as result_stream


def decode_record_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed record events saved as ``decoded``; undecodable values also go to ``dead_letters``.

    A corrupt value is a row like any other (marked ``corrupt``), so the
    job never stops on one; the dead-letter table is cut from the saved
    decoded table, not from a second decode.
    """
    root = job_output(spark, out, "decode")
    decoded = save_table(msg.decode_record_messages(Tables(spark, folder).record_messages), f"{root}/decoded")
    decoded.where("corrupt").select("partition", "offset", "raw_value").write.parquet(f"{root}/dead_letters")
    return decoded


def decode_message_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope columns rebuilt from binary headers."""
    return msg.decode_message_headers(Tables(spark, folder).record_messages)


def filter_routable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose requestId header names a request."""
    return msg.filter_routable_messages(Tables(spark, folder).record_messages)


def decode_status_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed status events with their pipeline stage."""
    return msg.decode_status_messages(Tables(spark, folder).status_messages)


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered and twice-read screened-record messages per request."""
    return msg.redelivery_report(Tables(spark, folder).record_messages)


def message_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate reads, corrupt values, unroutable values and bad headers per topic."""
    t = Tables(spark, folder)
    return msg.message_quality(t.record_messages, True).unionByName(
        msg.message_quality(t.status_messages, False))


def encode_record_messages(spark: SparkSession, folder: str, topic: str | None = None,
                           out: str | None = None) -> DataFrame:
    """Split record events of the registered files as keyed JSON messages with headers.

    The messages are saved as ``encoded`` (with their request and record)
    and their ``key``, ``value`` and ``headers`` are appended to ``topic``
    (by default ``record_topic`` under the job folder; a ``servers/topic``
    name with ``fmt`` kafka goes to a broker through
    :func:`~screenwright.sources.messages.write_messages`).
    """
    t = Tables(spark, folder)
    root = job_output(spark, out, "encode")
    split = intake.split_file_requests(t.file_lines, t.request_registry, t.product_config)
    encoded = save_table(msg.encode_record_messages(split), f"{root}/encoded")
    write_messages(encoded.select("key", "value", "headers"), topic or f"{root}/record_topic")
    return encoded


def run_result_store(spark: SparkSession, folder: str, out: str | None) -> result_stream.ResultStore:
    store = result_stream.ResultStore(job_output(spark, out, "results"))
    topic = stream_table(spark, table_path(folder, "record_messages"), MESSAGE_TYPE)
    result_stream.start_store_results(spark, topic, store).awaitTermination()
    return store


def store_screened_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Flat result rows, one per screened record and hit, stored by a stream over the record topic.

    Under ``out`` the stream writes ``results`` (partitioned by request),
    ``dead_letters`` and ``notifications``. Run again with the same ``out``, it
    resumes from its checkpoint and reads only new messages.
    """
    return result_stream.read_results(spark, run_result_store(spark, folder, out))


def request_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct screened records per registered request."""
    t = Tables(spark, folder)
    return results.request_progress(t.record_messages, t.request_registry)


def track_request_progress(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Last progress event of every request on the screened-record topic.

    The result store runs first; a second stream over its notifications
    recounts the touched requests and writes ``progress`` events under ``out``.
    """
    store = run_result_store(spark, folder, out)
    result_stream.start_track_progress(spark, store).awaitTermination()
    return result_stream.read_progress(spark, store)


def daily_screening_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Screened records, hit records and hits per business, product and day."""
    return results.daily_screening_volume(Tables(spark, folder).record_messages)


def risk_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records and hits per risk entry."""
    t = Tables(spark, folder)
    return results.risk_hit_counts(t.record_messages, t.risk_list)


def top_matched_risks(spark: SparkSession, folder: str) -> DataFrame:
    """Five most matched risk entries per business."""
    t = Tables(spark, folder)
    return results.top_matched_risks(t.record_messages, t.risk_list)


def hit_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Hit rate per record country."""
    return results.hit_rate_by_country(Tables(spark, folder).record_messages)


def apply_hit_rules(spark: SparkSession, folder: str, min_score: int = 50) -> DataFrame:
    """Post-screening rules: keep hits on known entries scoring at least ``min_score``."""
    t = Tables(spark, folder)
    return results.apply_hit_rules(t.record_messages, t.risk_list, min_score)


def alert_screening_context(spark: SparkSession, folder: str) -> DataFrame:
    """Screened record text and hit ids behind each screening-linked alert."""
    t = Tables(spark, folder)
    return results.alert_screening_context(t.alerts, t.record_messages)


def frame_records_as_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Framed files rebuilt from screened records, one text file per request.

    The framed lines are saved as ``lines`` and returned; the files are
    written from that table as ``files/<business>_<product>_<request>.txt``, and
    end with the last digit of their footer.
    """
    root = job_output(spark, out, "frame")
    lines = save_table(results.framed_file_lines(Tables(spark, folder).record_messages), f"{root}/lines")
    write_named_files(lines, f"{root}/files", "line_index")
    return lines


# The results above stated in DuckDB SQL over the same tables; the tests compare each job with its statement.

# Values that are not JSON objects are nulled before any JSON function sees them.
SCREENED_COPIES_SQL = """
  SELECT *, json_extract_string(txt, '$.requestId') AS rid,
         TRY_CAST(json_extract(txt, '$.recordNumber') AS BIGINT) AS rno
  FROM (SELECT * REPLACE (CASE WHEN ok THEN txt END AS txt)
        FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                             ELSE false END AS ok
              FROM (SELECT *, TRY(decode(value)) AS txt FROM record_messages)))
  WHERE ok
"""

REQUEST_PROGRESS_SQL = """
WITH c AS (""" + SCREENED_COPIES_SQL + """),
s AS (SELECT rid, count(DISTINCT rno) AS processed, max(TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT)) AS total
      FROM c WHERE rid IS NOT NULL AND regexp_matches(rid, '\\S') AND lower(rid) <> 'default' AND rno IS NOT NULL
      GROUP BY rid)
SELECT r.request_id, r.business_id, r.product_id, s.total AS total_records,
       coalesce(s.processed, 0)::BIGINT AS processed,
       coalesce(s.total IS NOT NULL AND coalesce(s.processed, 0) = s.total, false) AS complete
FROM request_registry r LEFT JOIN s ON s.rid = r.request_id
"""

REDELIVERY_COUNTS_SQL = """
WITH c AS (""" + SCREENED_COPIES_SQL + """)
SELECT rid AS request_id, count(*)::BIGINT AS messages,
       count(DISTINCT (topic, "partition", "offset"))::BIGINT AS distinct_messages,
       (count(*) - count(DISTINCT (topic, "partition", "offset")))::BIGINT AS replayed_reads,
       count(DISTINCT rno)::BIGINT AS distinct_records,
       (SELECT count(*) FROM (SELECT rno FROM c c2 WHERE c2.rid = c.rid AND c2.rno IS NOT NULL GROUP BY rno
                              HAVING count(DISTINCT (topic, "partition", "offset")) >= 2))::BIGINT AS redelivered_records
FROM c WHERE rid IS NOT NULL AND rno IS NOT NULL GROUP BY rid
"""

RESULT_ROW_COUNT_SQL = """
WITH c AS (""" + SCREENED_COPIES_SQL + """),
k AS (SELECT rid, rno, arg_max(txt, ("timestamp", "partition", "offset")) AS txt
      FROM c WHERE rid IS NOT NULL AND regexp_matches(rid, '\\S') AND lower(rid) <> 'default' AND rno IS NOT NULL
      GROUP BY rid, rno)
SELECT rid AS request_id, rno AS record_number,
       greatest(coalesce(json_array_length(json_extract(txt, '$.hits')), 0), 1)::BIGINT AS result_rows
FROM k
"""

STATUS_EVENTS_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM status_messages),
j0 AS (SELECT *, TRY(decode(value)) AS txt FROM d),
j AS (SELECT * REPLACE (CASE WHEN ok THEN txt END AS txt)
      FROM (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT'
                           ELSE false END AS ok FROM j0))
SELECT "partition", "offset", "timestamp",
       json_extract_string(txt, '$.businessId') AS business_id, json_extract_string(txt, '$.productId') AS product_id,
       json_extract_string(txt, '$.requestId') AS request_id,
       TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT) AS total_records,
       TRY_CAST(json_extract(txt, '$.totalRecordsProcessed') AS BIGINT) AS processed,
       json_extract_string(txt, '$.source') AS source,
       CASE lower(json_extract_string(txt, '$.source')) WHEN 'readandsplitfilerequest' THEN 0
            WHEN 'sparkstreamingstatenotifier' THEN 1 WHEN 'sparkoutputfilewriter' THEN 2 END AS stage
FROM j WHERE ok
  AND coalesce(length(json_extract_string(txt, '$.businessId')), 0) > 0
  AND coalesce(length(json_extract_string(txt, '$.productId')), 0) > 0
  AND coalesce(length(json_extract_string(txt, '$.requestId')), 0) > 0
"""

# The kept copy of each routable screened record and the time it was first read.
_KEPT_RECORDS_SQL = """
  SELECT rid, rno, arg_max(txt, ("timestamp", "partition", "offset")) AS txt, min("timestamp") AS first_ts
  FROM (""" + SCREENED_COPIES_SQL + """)
  WHERE rid IS NOT NULL AND regexp_matches(rid, '\\S') AND lower(rid) <> 'default' AND rno IS NOT NULL
  GROUP BY rid, rno
"""

# Hits of kept records whose matchableItemId is ASCII digits, read as an integer risk id.
_HIT_IDS_SQL = """
  SELECT rid, rno, business_id, TRY_CAST(item AS INTEGER) AS risk_id
  FROM (SELECT rid, rno, json_extract_string(txt, '$.businessId') AS business_id,
               json_extract_string(unnest(CAST(json_extract(txt, '$.hits') AS JSON[])), '$.matchableItemId') AS item
        FROM (""" + _KEPT_RECORDS_SQL + """)
        WHERE json_type(json_extract(txt, '$.hits')) = 'ARRAY')
  WHERE regexp_matches(item, '^[0-9]+$') AND TRY_CAST(item AS INTEGER) IS NOT NULL
"""

DAILY_VOLUME_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
n AS (SELECT *, CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                     THEN json_array_length(json_extract(txt, '$.hits')) ELSE 0 END AS h FROM k)
SELECT json_extract_string(txt, '$.businessId') AS business_id, json_extract_string(txt, '$.productId') AS product_id,
       CAST(first_ts AS DATE) AS day, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE h > 0)::BIGINT AS records_with_hits, sum(h)::BIGINT AS hits,
       (count(*) FILTER (WHERE h > 0))::DOUBLE / count(*) AS hit_rate
FROM n GROUP BY 1, 2, 3
"""

COUNTRY_HIT_RATE_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
n AS (SELECT *, CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                     THEN json_array_length(json_extract(txt, '$.hits')) ELSE 0 END AS h FROM k)
SELECT trim(json_extract_string(txt, '$.fileRequest."10"')) AS country, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE h > 0)::BIGINT AS records_with_hits,
       (count(*) FILTER (WHERE h > 0))::DOUBLE / count(*) AS hit_rate
FROM n GROUP BY 1
"""

RISK_HIT_COUNTS_SQL = """
WITH i AS (""" + _HIT_IDS_SQL + """),
a AS (SELECT risk_id, count(DISTINCT (rid, rno)) AS records, count(*) AS hits FROM i GROUP BY risk_id)
SELECT coalesce(r.risk_id, a.risk_id)::INTEGER AS risk_id, r.risk_id IS NOT NULL AS known, r.name,
       r.risk_score::INTEGER AS risk_score, coalesce(a.records, 0)::BIGINT AS records,
       coalesce(a.hits, 0)::BIGINT AS hits
FROM risk_list r FULL OUTER JOIN a ON a.risk_id = r.risk_id
"""

TOP_MATCHED_RISKS_SQL = """
WITH i AS (""" + _HIT_IDS_SQL + """),
p AS (SELECT business_id, risk_id, count(DISTINCT (rid, rno)) AS records
      FROM i WHERE risk_id IN (SELECT risk_id FROM risk_list) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY records DESC, risk_id) AS rk FROM p)
SELECT business_id, rk::INTEGER AS rank, risk_id::INTEGER AS risk_id, records::BIGINT AS records FROM r WHERE rk <= 5
"""

ROUTABLE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM record_messages),
h AS (SELECT "partition", "offset", TRY(decode(list_filter(headers, lambda x: x.key = 'requestId')[1].value)) AS rid,
             TRY(decode("key")) AS message_key
      FROM d)
SELECT "partition", "offset", rid AS request_id, message_key FROM h
WHERE rid IS NOT NULL AND regexp_matches(rid, '\\S') AND lower(rid) <> 'default'
"""

PROGRESS_EVENTS_SQL = """
WITH c AS (""" + SCREENED_COPIES_SQL + """),
k AS (SELECT json_extract_string(txt, '$.businessId') AS b, json_extract_string(txt, '$.productId') AS p, rid,
             TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT) AS t, rno
      FROM c WHERE rid IS NOT NULL AND regexp_matches(rid, '\\S') AND lower(rid) <> 'default' AND rno IS NOT NULL)
SELECT b AS business_id, p AS product_id, rid AS request_id, t AS total_records,
       count(DISTINCT rno)::BIGINT AS processed, 'SparkStreamingStateNotifier' AS source
FROM k WHERE length(b) > 0 AND length(p) > 0 AND length(rid) > 0 GROUP BY 1, 2, 3, 4
"""

HIT_RULES_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
h AS (SELECT rid, rno, CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                            THEN CAST(json_extract(txt, '$.hits') AS JSON[]) ELSE []::JSON[] END AS hits
      FROM k),
e AS (SELECT rid, rno, unnest(hits) AS hit, unnest(generate_series(1, len(hits))) AS pos FROM h WHERE len(hits) > 0),
x AS (SELECT e.rid, e.rno, e.pos, json_extract_string(e.hit, '$.matchableItemId') AS item,
             coalesce(s.risk_score >= 50, false) AS kept
      FROM e LEFT JOIN risk_list s
        ON s.risk_id = TRY_CAST(json_extract_string(e.hit, '$.matchableItemId') AS INTEGER)),
g AS (SELECT rid, rno, list(item ORDER BY pos) FILTER (WHERE kept) AS kept_ids,
             count(*) FILTER (WHERE NOT kept) AS dropped
      FROM x GROUP BY rid, rno)
SELECT h.rid AS request_id, h.rno AS record_number, coalesce(g.kept_ids, []::VARCHAR[]) AS kept_item_ids,
       coalesce(g.dropped, 0)::INTEGER AS dropped_hits, coalesce(len(g.kept_ids), 0) > 0 AS hit
FROM h LEFT JOIN g ON g.rid = h.rid AND g.rno = h.rno
"""

MESSAGE_QUALITY_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", value, headers, true AS record_topic FROM record_messages
  UNION ALL
  SELECT topic, "partition", "offset", value, NULL, false FROM status_messages),
d AS (SELECT topic, "partition", "offset", count(*) AS reads, any_value(value) AS value,
             any_value(headers) AS headers, any_value(record_topic) AS record_topic
      FROM m GROUP BY topic, "partition", "offset"),
j AS (SELECT *, TRY(decode(value)) AS txt FROM d),
k0 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok
       FROM j),
k AS (SELECT * REPLACE (CASE WHEN ok THEN txt END AS txt) FROM k0),
h AS (SELECT *,
             coalesce(len(list_filter(headers, lambda x: x.key = 'requestId')) > 0
                      AND len(list_filter(headers, lambda x: x.key = 'fileName')) > 0
                      AND len(list_filter(headers, lambda x: x.key = 'isValidRecord')) > 0
                      AND octet_length(list_filter(headers, lambda x: x.key = 'recordNumber')[1].value) = 8
                      AND octet_length(list_filter(headers, lambda x: x.key = 'fieldLength')[1].value) = 8
                      AND octet_length(list_filter(headers, lambda x: x.key = 'totalRecords')[1].value) = 4,
                      false) AS header_ok
      FROM k)
SELECT topic, sum(reads)::BIGINT AS "rows", count(*)::BIGINT AS distinct_messages,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS corrupt,
       count(*) FILTER (WHERE ok AND NOT coalesce(regexp_matches(json_extract_string(txt, '$.requestId'), '\\S')
                                                  AND lower(json_extract_string(txt, '$.requestId')) <> 'default',
                                                  false))::BIGINT AS unroutable,
       (CASE WHEN bool_or(record_topic) THEN count(*) FILTER (WHERE NOT header_ok) END)::BIGINT AS bad_headers
FROM h GROUP BY topic
"""

RESULT_ROWS_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
r AS (SELECT rid, rno, txt,
             CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                  THEN CAST(json_extract(txt, '$.hits') AS JSON[]) ELSE []::JSON[] END AS hits,
             array_to_string(list_transform(
               list_sort(list_transform(
                 map_entries(json_transform(json_extract(txt, '$.fileRequest'), '"MAP(VARCHAR, VARCHAR)"')),
                 lambda e: struct_pack(n := TRY_CAST(e.key AS BIGINT), k := e.key, v := e.value))),
               lambda e: coalesce(e.v, '')), '|') AS raw_text
      FROM k),
h AS (SELECT rid, rno, unnest(hits) AS hit, unnest(generate_series(0, len(hits) - 1)) AS hit_index
      FROM r WHERE len(hits) > 0
      UNION ALL
      SELECT rid, rno, NULL, NULL FROM r WHERE len(hits) = 0)
SELECT r.rid AS request_id, json_extract_string(r.txt, '$.businessId') AS business_id,
       json_extract_string(r.txt, '$.productId') AS product_id, json_extract_string(r.txt, '$.filePath') AS file_path,
       json_extract_string(r.txt, '$.fileName') AS file_name, r.rno AS record_number,
       TRY_CAST(json_extract(r.txt, '$.fieldLength') AS INTEGER) AS field_length,
       TRY_CAST(json_extract(r.txt, '$.totalRecords') AS BIGINT) AS total_records,
       TRY_CAST(json_extract(r.txt, '$.valid') AS BOOLEAN) AS valid,
       json_extract_string(r.txt, '$.errorMessage') AS error_message, true AS post_filter_applied,
       r.raw_text, h.hit_index::INTEGER AS hit_index,
       json_extract_string(h.hit, '$.matchId') AS match_id, json_extract_string(h.hit, '$.description') AS description,
       json_extract_string(h.hit, '$.matchableItemId') AS matchable_item_id,
       CASE WHEN h.hit_index IS NOT NULL THEN 'risk' END AS decision
FROM r JOIN h ON h.rid = r.rid AND h.rno = r.rno
"""

ALERT_CONTEXT_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
r AS (SELECT rid, rno,
             array_to_string(list_transform(
               list_sort(list_transform(
                 map_entries(json_transform(json_extract(txt, '$.fileRequest'), '"MAP(VARCHAR, VARCHAR)"')),
                 lambda e: struct_pack(n := TRY_CAST(e.key AS BIGINT), k := e.key, v := e.value))),
               lambda e: coalesce(e.v, '')), '|') AS raw_text,
             list_transform(CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
                                 THEN CAST(json_extract(txt, '$.hits') AS JSON[]) ELSE []::JSON[] END,
                            lambda h: json_extract_string(h, '$.matchableItemId')) AS ids
      FROM k)
SELECT a.alert_id, a.request_id, a.record_number, r.rid IS NOT NULL AS found, r.raw_text, r.ids AS hit_item_ids
FROM alerts a LEFT JOIN r ON r.rid = a.request_id AND r.rno = a.record_number
WHERE a.request_id IS NOT NULL AND a.record_number IS NOT NULL
"""

FRAMED_LINES_SQL = """
WITH k AS (""" + _KEPT_RECORDS_SQL + """),
r AS (SELECT rid, rno, json_extract_string(txt, '$.businessId') AS b, json_extract_string(txt, '$.productId') AS p,
             regexp_replace(array_to_string(list_transform(
               list_sort(list_transform(
                 map_entries(json_transform(json_extract(txt, '$.fileRequest'), '"MAP(VARCHAR, VARCHAR)"')),
                 lambda e: struct_pack(n := TRY_CAST(e.key AS BIGINT), k := e.key, v := e.value))),
               lambda e: coalesce(e.v, '')), '|'), '[\\r\\n]', '', 'g') AS line
      FROM k WHERE json_type(json_extract(txt, '$.fileRequest')) = 'OBJECT'),
f AS (SELECT rid, arg_min(b, rno) AS b, arg_min(p, rno) AS p, count(*) AS n FROM r GROUP BY rid),
names AS (SELECT rid, b, p, n, concat_ws('_', coalesce(b, ''), coalesce(p, ''), rid) || '.txt' AS file_name FROM f)
SELECT file_name, 0::BIGINT AS line_index,
       concat_ws(',', 'BusinessName', coalesce(b, ''), 'ProductName', coalesce(p, ''), 'ref', rid) AS line
FROM names
UNION ALL
SELECT names.file_name, (rank() OVER (PARTITION BY r.rid ORDER BY r.rno))::BIGINT, r.line
FROM r JOIN names ON names.rid = r.rid
UNION ALL
SELECT file_name, (n + 1)::BIGINT, CAST(n AS VARCHAR) FROM names
"""

DECODED_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT ON ("partition", "offset") * FROM record_messages),
j0 AS (SELECT *, TRY(decode(value)) AS txt FROM d),
j1 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN json_type(txt) = 'OBJECT' ELSE false END AS ok
       FROM j0),
j AS (SELECT * REPLACE (CASE WHEN ok THEN txt END AS txt), txt AS raw FROM j1)
SELECT "partition", "offset",
       json_extract_string(txt, '$.requestId') AS request_id, json_extract_string(txt, '$.businessId') AS business_id,
       json_extract_string(txt, '$.productId') AS product_id, json_extract_string(txt, '$.filePath') AS file_path,
       TRY_CAST(json_extract(txt, '$.recordNumber') AS BIGINT) AS record_number,
       TRY_CAST(json_extract(txt, '$.fieldLength') AS INTEGER) AS field_length,
       TRY_CAST(json_extract(txt, '$.totalRecords') AS BIGINT) AS total_records,
       TRY_CAST(json_extract(txt, '$.valid') AS BOOLEAN) AS valid,
       CASE WHEN json_type(json_extract(txt, '$.fileRequest')) = 'OBJECT'
            THEN json_transform(json_extract(txt, '$.fileRequest'), '"MAP(VARCHAR, VARCHAR)"') END AS field_map,
       CASE WHEN json_type(json_extract(txt, '$.hits')) = 'ARRAY'
            THEN list_transform(CAST(json_extract(txt, '$.hits') AS JSON[]),
                                lambda h: CASE WHEN json_type(h) = 'OBJECT' THEN struct_pack(
                                  match_id := json_extract_string(h, '$.matchId'),
                                  description := json_extract_string(h, '$.description'),
                                  matchable_item_id := json_extract_string(h, '$.matchableItemId'),
                                  decision := json_extract_string(h, '$.decision')) END) END AS hits,
       NOT ok AS corrupt, CASE WHEN NOT ok THEN raw END AS raw_value
FROM j
"""
