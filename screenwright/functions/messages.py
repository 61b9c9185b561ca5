"""Message codecs: JSON values and binary headers of the record and status topics.

Messages have the usual topic-source shape: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType`` and
``headers`` (array of ``key``/``value`` structs). Decoding is done with
built-in expressions (``from_json``, ``conv``/``hex``), so it stays in the JVM
and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwright.functions.text import non_blank

CORRUPT_FIELD = "_corrupt_value"

HIT_TYPE = T.StructType([
    T.StructField("matchId", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("matchableItemId", T.StringType()),
    T.StructField("decision", T.StringType()),
])

# Wire layout of a screened-record message value.
RECORD_VALUE_TYPE = T.StructType([
    T.StructField("fileRequest", T.MapType(T.StringType(), T.StringType())),
    T.StructField("requestId", T.StringType()),
    T.StructField("businessId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("filePath", T.StringType()),
    T.StructField("recordNumber", T.LongType()),
    T.StructField("fieldLength", T.IntegerType()),
    T.StructField("fileName", T.StringType()),
    T.StructField("errorMessage", T.StringType()),
    T.StructField("hits", T.ArrayType(HIT_TYPE)),
    T.StructField("postFilterApplied", T.BooleanType()),
    T.StructField("totalRecords", T.LongType()),
    T.StructField("rawText", T.StringType()),
    T.StructField("valid", T.BooleanType()),
])

# Wire layout of a request-status message value.
STATUS_VALUE_TYPE = T.StructType([
    T.StructField("businessId", T.StringType()),
    T.StructField("productId", T.StringType()),
    T.StructField("requestId", T.StringType()),
    T.StructField("totalRecords", T.LongType()),
    T.StructField("totalRecordsProcessed", T.LongType()),
    T.StructField("source", T.StringType()),
])

# Status event sources, by pipeline stage: split (0), progress (1), export (2).
SPLIT_SOURCE = "ReadAndSplitFileRequest"
PROGRESS_SOURCE = "SparkStreamingStateNotifier"
EXPORT_SOURCE = "SparkOutputFileWriter"

HEADER_TYPE = T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
]))


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_json_value(value: Column, schema: T.StructType) -> Column:
    """Parse a binary or text JSON value into ``schema`` plus a corrupt marker.

    The result is a struct with the schema's fields and a boolean ``ok`` that
    is true only when the value is valid UTF-8 and a JSON object. Values that
    fail keep null fields; the caller routes them to a dead-letter output.
    """
    text = value.cast("string")
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
    parsed = F.from_json(text, _with_corrupt(schema), {**strict, "columnNameOfCorruptRecord": CORRUPT_FIELD})
    # A schema mismatch inside a well-formed object also sets the corrupt
    # column; parsing as a map separates that case from malformed text and is
    # done only for the (rare) flagged rows. As the element of an array, an
    # object followed by anything else is not one element.
    is_object = F.when(parsed.isNull(), F.lit(False)).when(
        parsed[CORRUPT_FIELD].isNull(), F.lit(True)).otherwise(
        F.from_json(text, "map<string,string>", strict).isNotNull())
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    ok = F.coalesce(F.is_valid_utf8(text) & is_object & alone, F.lit(False))
    fields = [F.when(ok, parsed[f.name]).alias(f.name) for f in schema.fields]
    return F.struct(*fields, ok.alias("ok"))


def routable_request(request_id: Column) -> Column:
    """A request id that names a request: not null, not blank, not 'default' in any case."""
    return request_id.isNotNull() & non_blank(request_id) & (F.lower(request_id) != "default")


def header_value(headers: Column, key: str) -> Column:
    """Value of the first header with ``key`` (null when absent)."""
    return F.try_element_at(F.filter(headers, lambda h: h["key"] == F.lit(key)), F.lit(1))["value"]


def has_header(headers: Column, key: str) -> Column:
    return F.coalesce(F.exists(headers, lambda h: h["key"] == F.lit(key)), F.lit(False))


def header_text(headers: Column, key: str) -> Column:
    return header_value(headers, key).cast("string")


def big_endian_long(b: Column) -> Column:
    """Signed big-endian 8-byte integer, null unless exactly 8 bytes."""
    return F.when(F.octet_length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def big_endian_int(b: Column) -> Column:
    """Signed big-endian 4-byte integer, null unless exactly 4 bytes."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


def long_to_bytes(n: Column) -> Column:
    """Big-endian 8-byte encoding of a long (two's complement)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def int_to_bytes(n: Column) -> Column:
    """Big-endian 4-byte encoding of an int (two's complement)."""
    return F.unhex(F.substring(F.lpad(F.hex(n.cast("int").cast("bigint")), 16, "0"), 9, 8))


def status_stage(source: Column) -> Column:
    """Pipeline stage of a status source: 0 split, 1 progress, 2 export, else null."""
    s = F.lower(source)
    return (F.when(s == SPLIT_SOURCE.lower(), F.lit(0))
            .when(s == PROGRESS_SOURCE.lower(), F.lit(1))
            .when(s == EXPORT_SOURCE.lower(), F.lit(2)))
