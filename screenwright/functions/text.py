"""Record text helpers: splitting, trimming and rebuilding raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record fields by position, as the 13-field record layout defines them.
RECORD_FIELDS = ["id", "name", "phone", "address", "dob", "ssn", "occupation", "income",
                 "risk_score", "transaction_amount", "country", "email", "status"]

FIELD_SEPARATOR = r"\|"


def split_fields(line: Column) -> Column:
    """Split on '|' keeping every empty field (an empty line gives one field)."""
    return F.split(line, FIELD_SEPARATOR, -1)


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing blanks (space characters)."""
    return F.trim(c)


def is_ascii_digits(c: Column) -> Column:
    return c.rlike(r"^[0-9]+$")


def non_blank(c: Column) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return c.rlike(r"\S")


def fields_to_map(fields: Column) -> Column:
    """Map from 0-based position (as text) to field value."""
    return F.map_from_entries(F.transform(fields, lambda v, i: F.struct(i.cast("string"), v)))


def map_to_raw_text(field_map: Column) -> Column:
    """Join map values with '|' in ascending numeric key order.

    Null values become empty text so that later fields keep their positions.
    """
    entries = F.transform(F.map_entries(field_map),
                          lambda e: F.struct(e["key"].try_cast("bigint").alias("k"),
                                             e["key"].alias("key"), e["value"].alias("value")))
    ordered = F.array_sort(entries)
    return F.array_join(F.transform(ordered, lambda e: F.coalesce(e["value"], F.lit(""))), "|")
