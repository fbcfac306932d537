"""Ride exports to typed rides.

Two export layouts exist.  The closed-year history export writes times as
``M/d/yyyy H:mm`` and states each ride's borough; the current-month feed writes
ISO times, has no borough and is delivered in pieces, where a ride may be
re-delivered unchanged or corrected later.  Both become one typed schema with
one row per ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.config import require_utc, table_path
from dockflow.functions.text import text_or_null
from dockflow.functions.times import parse_current_time, parse_history_time

TEXT_COLUMNS = ["ride_id", "rideable_type", "start_station_id", "start_station_name", "member_casual"]
COORD_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

# Column order of a typed ride; ``boro_name`` or ``ingested_at`` follow.
RIDE_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_id",
    "start_station_name",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def _coord(c: str):
    # NaN is not a coordinate; it becomes NULL like a missing value.
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def _typed(raw: DataFrame, parse, extra: list) -> DataFrame:
    require_utc(raw.sparkSession)
    cols = []
    for c in RIDE_COLUMNS:
        if c in ("started_at", "ended_at"):
            cols.append(parse(F.col(c)).alias(c))
        elif c in COORD_COLUMNS:
            cols.append(_coord(c).alias(c))
        else:
            cols.append(text_or_null(F.col(c)).alias(c))
    return raw.select(*cols, *extra)


def type_history_rows(raw: DataFrame) -> DataFrame:
    """Typed rows of the history export, one per exported row (repeats kept)."""
    return _typed(raw, parse_history_time, [text_or_null(F.col("boro_name")).alias("boro_name")])


def history_rides(raw: DataFrame) -> DataFrame:
    """Typed history rides, one row per ``ride_id``.

    A ride exported twice appears as identical rows, so dropping repeats by
    ``ride_id`` keeps exactly one; the de-duplication aggregates partially on
    the map side before the shuffle on ``ride_id``.  Unparsable times become
    NULL and are counted by the validation report instead of failing the job.
    """
    return type_history_rows(raw).dropDuplicates(["ride_id"])


def type_current_deliveries(raw: DataFrame) -> DataFrame:
    """Typed rows of the current feed, one per delivery (repeats kept)."""
    return _typed(raw, parse_current_time, [F.col("ingested_at")])


def latest_delivery(deliveries: DataFrame, key: str = "ride_id", order: str = "ingested_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order`` value.

    ``max(struct(order, ...))`` is an ordinary aggregate, so each map task
    first reduces its rows to one per key and only those cross the shuffle;
    a ride corrected many times costs no more than one delivered once.  Rows
    equal in key and order are identical copies, so any of them may win.
    """
    others = [c for c in deliveries.columns if c not in (key, order)]
    packed = F.max(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_latest")
    merged = deliveries.groupBy(key).agg(packed)
    return merged.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others], F.col(f"_latest.{order}").alias(order))


def current_rides(raw: DataFrame, columns=tuple(RIDE_COLUMNS)) -> DataFrame:
    """Typed current rides, one row per ``ride_id``, the latest delivery winning.

    Only ``columns`` are read and merged; the optimiser cannot drop unused ones
    from the merge by itself.
    """
    kept = [c for c in RIDE_COLUMNS if c in columns or c == "ride_id"]
    typed = type_current_deliveries(raw).select(*kept, "ingested_at")
    return latest_delivery(typed).select(*kept, "ingested_at")
