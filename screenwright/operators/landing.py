"""Landing folder: what the watcher saw, which files are settled, admitted and registered.

Input is the watcher's event table ``(file_path, event_type, modified_at,
size_bytes, observed_at)``. Everything is a per-path aggregate, so the work
is spread by path and the result has one row per path.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwright.functions.names import file_name, name_matches, name_part
from screenwright.functions.times import utc_text

CREATE, MODIFY, DELETE = "ENTRY_CREATE", "ENTRY_MODIFY", "ENTRY_DELETE"
DEFAULT_QUIET_SECONDS = 60


def latest_observed(events: DataFrame) -> datetime.datetime | None:
    """The greatest observed_at: the default reference time of the landing jobs."""
    return events.agg(F.max("observed_at")).first()[0]


def _as_of(events: DataFrame, as_of) -> Column:
    value = latest_observed(events) if as_of is None else as_of
    return F.lit(value).cast("timestamp")


def path_state(events: DataFrame, as_of=None) -> DataFrame:
    """Per path, over events observed up to ``as_of``: is it present, and its latest known file state.

    ``present`` is false when the latest event is a delete (a delete wins a
    tie). ``modified_at``/``size_bytes`` come from the latest non-delete
    event, ``last_modified`` is the greatest modified_at of non-delete events
    and ``last_size`` the size at that modification.
    """
    seen = events.where(F.col("observed_at") <= _as_of(events, as_of))
    is_delete = F.col("event_type") == DELETE
    live = ~is_delete
    return seen.groupBy("file_path").agg(
        F.max_by(is_delete, F.struct("observed_at", is_delete.cast("int"))).alias("_deleted_last"),
        F.max_by(F.struct("modified_at", "size_bytes"),
                 F.when(live, F.struct("observed_at", "modified_at", "size_bytes"))).alias("_latest"),
        F.max(F.when(live, F.col("modified_at"))).alias("last_modified"),
        F.max_by(F.col("size_bytes"), F.when(live & F.col("modified_at").isNotNull(),
                                             F.struct("modified_at", "size_bytes"))).alias("last_size"),
    ).select("file_path", (~F.col("_deleted_last")).alias("present"),
             F.col("_latest")["modified_at"].alias("modified_at"),
             F.col("_latest")["size_bytes"].alias("size_bytes"), "last_modified", "last_size")


def discover_landed_files(events: DataFrame, as_of=None) -> DataFrame:
    """Readable text files present in the landing folder at ``as_of``, one row per file."""
    name = file_name(F.col("file_path"))
    return (path_state(events, as_of).where("present")
            .select("file_path", name.alias("file_name"), "modified_at", "size_bytes")
            .where(F.col("file_name").endswith(".txt") & ~F.col("file_name").startswith("_")
                   & ~F.col("file_name").startswith(".")))


def filter_settled_files(events: DataFrame, as_of=None, quiet_seconds: int = DEFAULT_QUIET_SECONDS) -> DataFrame:
    """Paths whose last change is at least ``quiet_seconds`` before ``as_of``."""
    ref = _as_of(events, as_of)
    cutoff = ref - F.make_interval(secs=F.lit(quiet_seconds))
    return (path_state(events, as_of).where(F.col("present") & (F.col("last_modified") <= cutoff))
            .select("file_path", "last_modified", "last_size"))


def file_events(events: DataFrame) -> DataFrame:
    """Create events of well-named files, with business and product from the name."""
    name = file_name(F.col("file_path"))
    return (events.where((F.col("event_type") == CREATE) & name_matches(name))
            .withColumn("business_id", name_part(name, 1))
            .withColumn("product_id", name_part(name, 2)))


def admit_new_files(events: DataFrame, request_registry: DataFrame) -> DataFrame:
    """File events not yet registered, one row per (business, product, path)."""
    key = ["business_id", "product_id", "file_path"]
    return (file_events(events).select(*key).distinct()
            .join(request_registry.select(*key), key, "left_anti"))


def register_landed_files(events: DataFrame, request_registry: DataFrame, product_config: DataFrame,
                          as_of=None, quiet_seconds: int = DEFAULT_QUIET_SECONDS) -> DataFrame:
    """New requests for settled, well-named, unregistered files.

    The request id is the MD5 of the file name, so registering again gives
    the same id; files of unconfigured products are kept as REJECTED.
    """
    settled = filter_settled_files(events, as_of, quiet_seconds)
    name = file_name(F.col("file_path"))
    candidates = (settled.where(name_matches(name))
                  .join(request_registry.select("file_path"), "file_path", "left_anti")
                  .select(F.md5(F.encode(name, "UTF-8")).alias("request_id"),
                          name_part(name, 1).alias("business_id"), name_part(name, 2).alias("product_id"),
                          "file_path", F.col("last_modified").alias("modified_at")))
    configured = product_config.select("business_id", "product_id", F.lit(True).alias("_configured")) \
        .dropDuplicates(["business_id", "product_id"])
    ok = F.coalesce(F.col("_configured"), F.lit(False))
    return (candidates.join(configured, ["business_id", "product_id"], "left")
            .select("request_id", "business_id", "product_id", "file_path", "modified_at",
                    F.when(ok, F.lit("INITIALIZED")).otherwise(F.lit("REJECTED")).alias("status"),
                    F.when(~ok, F.lit("unknown product")).alias("reason")))


def new_file_events(events: DataFrame) -> DataFrame:
    """One file event per well-named path: its first create, time rendered in UTC."""
    first = (file_events(events).groupBy("file_path")
             .agg(F.min_by(F.struct("business_id", "product_id", "modified_at"),
                           F.struct("observed_at", "modified_at")).alias("e")))
    return first.select(
        F.col("e")["business_id"].alias("business_id"), F.col("e")["product_id"].alias("product_id"),
        "file_path", utc_text(F.col("e")["modified_at"]).alias("timestamp"),
        F.lit(CREATE).alias("event_type"))


def landing_file_anomalies(events: DataFrame) -> DataFrame:
    """(path, anomaly) pairs: grew, deleted, repeated, hidden or partial, empty, badly named."""
    name = file_name(F.col("file_path"))
    cols = events.columns
    repeats = events.groupBy(*cols).count().where(F.col("count") >= 2) \
        .select("file_path").distinct().withColumn("_repeated", F.lit(True))
    is_delete = F.col("event_type") == DELETE
    per = events.groupBy("file_path").agg(
        F.countDistinct("size_bytes").alias("_sizes"),
        F.max(is_delete.cast("int")).alias("_deleted"),
        F.max_by(F.col("size_bytes"), F.when(~is_delete, F.struct("observed_at", "size_bytes"))).alias("_last_size"))
    hidden = name.startswith("_") | name.startswith(".") | name.endswith(".part")
    flags = (per.join(repeats, "file_path", "left")
             .select("file_path", F.array(
                 F.when(F.col("_sizes") >= 2, F.lit("grew_after_create")),
                 F.when(F.col("_deleted") == 1, F.lit("deleted")),
                 F.when(F.col("_repeated"), F.lit("repeated_event")),
                 F.when(hidden, F.lit("hidden_or_partial")),
                 F.when(F.col("_last_size") == 0, F.lit("empty")),
                 F.when(~hidden & ~name_matches(name), F.lit("bad_name"))).alias("_a")))
    return flags.select("file_path", F.explode(F.filter("_a", lambda a: a.isNotNull())).alias("anomaly"))
