"""UTC dates and times of timestamps, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def utc_text(ts: Column) -> Column:
    """ISO-8601 text with microseconds: yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'."""
    rest = F.pmod(F.unix_micros(ts), F.lit(DAY_MICROS))
    second = F.floor(rest / 1_000_000)
    clock = F.format_string("%02d:%02d:%02d.%06d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60,
                            rest % 1_000_000)
    return F.concat(utc_date(ts).cast("string"), F.lit("T"), clock, F.lit("Z"))
