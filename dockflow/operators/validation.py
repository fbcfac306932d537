"""Data-quality report over typed rides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def faults() -> list:
    """Fault names with the condition that marks a ride with each."""
    return [
        ("bad_start_time", F.col("started_at").isNull()),
        ("bad_end_time", F.col("ended_at").isNull()),
        ("no_end_point", F.col("end_lat").isNull() | F.col("end_lng").isNull()),
        ("blank_station", F.col("start_station_id") == F.lit("")),
        ("unknown_rider", ~F.coalesce(F.col("member_casual").isin("member", "casual"), F.lit(False))),
        (
            "negative_duration",
            F.col("started_at").isNotNull() & F.col("ended_at").isNotNull() & (F.col("ended_at") < F.col("started_at")),
        ),
    ]


def ride_faults(rides: DataFrame, source: str) -> DataFrame:
    """Rides per fault in one ride table: ``source, fault, rides``.

    Each ride yields the names of its faults as an array, exploded and counted
    in one pass with a partial aggregate; faults with no ride are absent.
    """
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in faults()])
    marked = rides.select(F.explode(F.filter(names, lambda x: x.isNotNull())).alias("fault"))
    return marked.groupBy("fault").agg(F.count(F.lit(1)).alias("rides")).select(
        F.lit(source).alias("source"), "fault", "rides"
    )


def ride_validation(tables: dict) -> DataFrame:
    """Fault counts of several ride tables, keyed by source name."""
    out = None
    for source, rides in tables.items():
        part = ride_faults(rides, source)
        out = part if out is None else out.unionByName(part)
    return out
