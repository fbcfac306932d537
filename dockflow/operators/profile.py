"""Station profiles: what each station's rides look like.

One ``groupBy`` computes all measures, so the rides are scanned once and cross
the shuffle once, already reduced to one partial row per station and map task.
A station holding a third of all rides costs no more in the shuffle than any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.operators.enrich import with_calendar, with_distance

MEASURES = [
    "total_rides",
    "avg_distance",
    "casual_rides",
    "member_rides",
    "peak_hour",
    "rides_weekend",
    "start_lat",
    "start_lng",
]


def _exact(c: str) -> Column:
    """A measure as a decimal, whose sums are the same in any order and can be taken back."""
    return F.col(c).cast("decimal(22,12)")


def _mean(c: str) -> Column:
    # The sum skips NULLs and is NULL over no values; NaN never enters.
    return F.try_divide(F.sum(_exact(c)).cast("double"), F.count(c))


def _rides_by_hour() -> Column:
    # Plain counts keep the aggregation hashed however many stations there are;
    # ``mode`` would fall back to sorting.
    return F.array(*[F.count_if(F.col("hour") == h) for h in range(24)])


def _busiest(by_hour: Column) -> Column:
    """The busiest hour of 24 counts, the lowest on a tie; NULL if all are 0."""
    most = F.array_max(by_hour)
    return F.when(most > 0, F.array_position(by_hour, most) - 1).cast("int")


def profile_measures() -> list:
    """The aggregate expressions of a station profile.

    ``peak_hour`` is the busiest start hour, the lowest hour on a tie.
    """
    return [
        F.count(F.lit(1)).alias("total_rides"),
        _mean("distance").alias("avg_distance"),
        F.count_if(F.col("member_casual") == "casual").alias("casual_rides"),
        F.count_if(F.col("member_casual") == "member").alias("member_rides"),
        _rides_by_hour().alias("_by_hour"),
        F.count_if(F.col("is_weekend")).alias("rides_weekend"),
        _mean("start_lat").alias("start_lat"),
        _mean("start_lng").alias("start_lng"),
    ]


def enrich_for_profile(rides: DataFrame) -> DataFrame:
    """Rides with ``distance``, ``hour`` and ``is_weekend`` added."""
    return with_calendar(with_distance(rides))


def station_profile(rides: DataFrame, keys=("start_station_id",), enriched: bool = False) -> DataFrame:
    """Per station key: the eight profile measures.

    ``keys`` is ``start_station_id`` for the history rides and
    ``start_station_id, start_station_name, boro_name`` for the current month,
    so a renamed station there gives two rows.  The blank station id is a
    pseudo-station of its own.
    """
    keys = list(keys)
    source = rides if enriched else enrich_for_profile(rides)
    measured = source.groupBy(*keys).agg(*profile_measures())
    return measured.withColumn("peak_hour", _busiest(F.col("_by_hour"))).select(*keys, *MEASURES)


def _ride_shares() -> dict[str, Column]:
    """What one ride adds to each sum of its station."""

    def known(c: str) -> Column:
        return F.col(c).isNotNull().cast("long")

    measures = {f"{c}_sum": F.coalesce(_exact(c), F.lit(0).cast("decimal(22,12)")) for c in SUMMED}
    counts = {f"{c}_count": known(c) for c in SUMMED}
    riders = {f"{rider}_rides": (F.coalesce("member_casual", F.lit("")) == rider).cast("long") for rider in ("casual", "member")}
    hours = {f"hour_{h}": F.coalesce(F.col("hour") == h, F.lit(False)).cast("long") for h in range(24)}
    weekend = {"rides_weekend": F.coalesce("is_weekend", F.lit(False)).cast("long")}
    return {"total_rides": F.lit(1).cast("long"), **measures, **counts, **riders, **weekend, **hours}


SUMMED = ["distance", "start_lat", "start_lng"]


def station_sums(rides: DataFrame, keys, weight: str) -> DataFrame:
    """Sums from which ``profile_of_sums`` makes a profile: per station key, all ride shares times ``weight``.

    ``rides`` has ``distance``, ``hour`` and ``is_weekend``.  A weight of -1
    takes a ride back exactly, so sums can follow corrections.
    """
    return rides.groupBy(*keys).agg(*[F.sum(share * F.col(weight)).alias(name) for name, share in _ride_shares().items()])


def add_sums(sums: DataFrame, changes: DataFrame, keys) -> DataFrame:
    """``sums`` after ``changes``; stations without rides are dropped."""
    names = [c for c in changes.columns if c not in keys]
    types = dict(changes.dtypes)
    # Adding widens decimals; they keep the type of the changes, with room for 10 ** 18 rides.
    added = sums.unionByName(changes).groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in names])
    return added.where("total_rides != 0")


def profile_of_sums(sums: DataFrame, keys) -> DataFrame:
    """The eight profile measures of each row of ``station_sums``."""
    means = {c: F.try_divide(F.col(f"{c}_sum").cast("double"), F.col(f"{c}_count")) for c in SUMMED}
    measures = {"avg_distance": means.pop("distance"), **means, "peak_hour": _busiest(F.array(*[f"hour_{h}" for h in range(24)]))}
    return sums.select(*keys, *[measures.get(m, F.col(m)).alias(m) for m in MEASURES])


def peak_hour_index(rides: DataFrame, key: str = "start_station_id") -> DataFrame:
    """Per station: ``peak_hour`` and its 1-based position among the station's distinct hours."""
    counted = with_calendar(rides).groupBy(key).agg(_rides_by_hour().alias("_by_hour"))
    peaks = counted.withColumn("peak_hour", _busiest(F.col("_by_hour")))
    up_to_peak = F.slice("_by_hour", 1, F.coalesce("peak_hour", F.lit(0)) + 1)
    index = F.when(F.col("peak_hour").isNotNull(), F.size(F.filter(up_to_peak, lambda rides: rides > 0)))
    return peaks.select(key, "peak_hour", index.alias("peak_index"))


def hourly_rides(rides: DataFrame, keys="start_station_id") -> DataFrame:
    """Rides per station (``keys``: a column or a list) and start hour of day.

    Rides without a start time are left out.  The time-resolved demand of
    each station: at most 24 rows per station, counted with a partial
    aggregate, so a station with a third of all rides sends one partial
    count per hour and map task through the shuffle.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    source = with_calendar(rides).where(F.col("hour").isNotNull())
    return source.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("rides"))
