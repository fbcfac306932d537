"""Measured bike flows, changes since last year, riding by weather, and checks of the model-based plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import flows, revenue
from dockflow.operators.weather import hourly_weather
from dockflow.plans import sql
from dockflow.plans.current import PROFILE_KEYS
from dockflow.plans.inputs import current_with_zone, load_current, load_history, load_tariff
from dockflow.plans.reports import rebalancing_plan, revenue_projection
from dockflow.sources.rides import read_table


def station_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departures and arrivals of the current rides."""
    rides = load_current(spark, base_dir, ("start_station_id", "started_at", "ended_at"))
    return flows.station_moves(rides, read_table(spark, base_dir, "ride_returns"))


def station_net_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes that reach and leave each station by hour of day: the measured imbalance."""
    return flows.net_flow(station_moves(spark, base_dir))


def opening_bikes_needed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest bikes each station must hold at midnight so that it never runs empty that day."""
    return flows.opening_bikes(station_moves(spark, base_dir))


def station_year_over_year(spark: SparkSession, base_dir: str, month: str = "2024-10") -> DataFrame:
    """Each station's rides in ``month`` against the same month a year before; stations opened and closed since."""
    first = F.to_date(F.lit(month + "-01"))
    started = F.trunc("started_at", "month")

    def counted(rides: DataFrame, start, now: int) -> DataFrame:
        return rides.groupBy("start_station_id", F.lit(now).alias("now")).agg(F.count_if(started == start).alias("rides"))

    before = counted(load_history(spark, base_dir), F.add_months(first, -12), 0)
    after = counted(load_current(spark, base_dir, ("start_station_id", "started_at")), first, 1)
    is_now = F.col("now") == 1
    stations = before.union(after).groupBy("start_station_id").agg(
        F.sum(F.when(~is_now, F.col("rides")).otherwise(0)).alias("rides_before"),
        F.sum(F.when(is_now, F.col("rides")).otherwise(0)).alias("rides_now"),
        F.when(F.min("now") == 1, "opened").when(F.max("now") == 0, "closed").otherwise("open").alias("status"),
    )
    change = F.col("rides_now") - F.col("rides_before")
    growth = F.when(F.col("rides_before") > 0, change / F.col("rides_before"))
    ridden = stations.where((F.col("rides_before") > 0) | (F.col("rides_now") > 0))
    return ridden.select("start_station_id", "rides_before", "rides_now", change.alias("change"), growth.alias("growth"), "status")


def rides_by_weather(spark: SparkSession, base_dir: str, year: int = 2023, band: int = 5) -> DataFrame:
    """Rides per hour of ``year`` by temperature band (``band`` degrees Celsius wide) and rain.

    An hour has the latest temperature observed in it, and is wet if any
    precipitation was; hours without rides count too.
    """
    hours = spark.sql(f"SELECT explode(sequence(timestamp'{year}-01-01', timestamp'{year}-12-31 23:00:00', interval 1 hour)) AS hour")
    weather = hourly_weather(read_table(spark, base_dir, "weather_observations"))
    weather = weather.select("hour", F.col("temperature_c").alias("temperature"), "wet")
    rides = load_history(spark, base_dir).groupBy(F.date_trunc("hour", "started_at").alias("hour")).agg(F.count("*").alias("rides"))
    known = hours.join(weather, "hour", "left").join(rides, "hour", "left")
    bands = known.groupBy((F.floor(F.col("temperature") / band) * band).cast("int").alias("band_from"), "wet")
    counted = bands.agg(F.count("*").alias("hours"), F.coalesce(F.sum("rides"), F.lit(0)).alias("rides"))
    return counted.withColumn("rides_per_hour", F.col("rides") / F.col("hours"))


def check_plan(plan: DataFrame, flow: DataFrame) -> DataFrame:
    """Each row of a rebalancing plan with its station's measured net flow, and whether the two agree.

    Donors should gather bikes and receivers lose them.  A station without
    flow has 0; a row without a station id has NULL.
    """
    totals = flow.groupBy(F.col("station_id").alias("start_station_id")).agg(F.sum("net_flow").alias("net_flow"))
    has_id = F.col("start_station_id") != ""
    measured = plan.join(totals, "start_station_id", "left").withColumn("net_flow", F.when(has_id, F.coalesce("net_flow", F.lit(0))))
    agrees = F.when(F.col("side") == "surplus", F.col("net_flow") > 0).otherwise(F.col("net_flow") < 0)
    return measured.select(*PROFILE_KEYS, "side", "amount", "net_flow", agrees.alias("agrees"))


def check_revenue(projection: DataFrame, costs: DataFrame) -> DataFrame:
    """Projected revenue next to what the station's rides earned; NULL if none has a known price."""
    paid = costs.groupBy(*[F.col(c).alias(f"paid_{c}") for c in PROFILE_KEYS]).agg(F.count("cost").alias("priced_rides"), F.sum("cost").alias("actual_revenue"))
    same = [F.col(c).eqNullSafe(F.col(f"paid_{c}")) for c in PROFILE_KEYS]
    return projection.join(paid, same, "left").select(
        *PROFILE_KEYS, "predicted_revenue", "predicted_revenue_monthly", F.coalesce("priced_rides", F.lit(0)).alias("priced_rides"), "actual_revenue"
    )


def rebalancing_plan_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rebalancing plan held against the measured flow of bikes."""
    return check_plan(rebalancing_plan(spark, base_dir), station_net_flow(spark, base_dir))


def revenue_projection_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revenue projection held against what the current month's rides earned."""
    costs = revenue.ride_cost(current_with_zone(spark, base_dir), load_tariff(spark, base_dir))
    return check_revenue(revenue_projection(spark, base_dir), costs)


# ---------------------------------------------------------------- DuckDB SQL of the results

_MOVES = f"""
WITH c AS ({sql.CURRENT_RIDES}),
r AS (SELECT ride_id, end_station_id FROM ride_returns QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) = 1),
m AS (
  SELECT start_station_id AS station_id, started_at AS moment, 1 AS d, 0 AS a FROM c
  UNION ALL SELECT end_station_id, ended_at, 0, 1 FROM c JOIN r USING (ride_id)),
moves AS (SELECT * FROM m WHERE station_id NOT IN ('', 'NA') AND moment IS NOT NULL)
"""

STATION_NET_FLOW_SQL = _MOVES + """
SELECT station_id, CAST(hour(moment) AS INTEGER) AS hour, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
       CAST(sum(a) - sum(d) AS BIGINT) AS net_flow
FROM moves GROUP BY ALL
"""

OPENING_BIKES_NEEDED_SQL = _MOVES + """
, run AS (SELECT *, CAST(moment AS DATE) AS day, sum(d - a) OVER (PARTITION BY station_id, CAST(moment AS DATE) ORDER BY moment, d ROWS UNBOUNDED PRECEDING) AS missing FROM moves),
days AS (SELECT station_id, day, sum(d) AS departures, sum(a) AS arrivals, greatest(max(missing), 0) AS needed FROM run GROUP BY ALL)
SELECT station_id, day, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals, CAST(needed AS BIGINT) AS bikes_needed,
       CASE WHEN needed > 0 THEN (SELECT min(moment) FROM run WHERE run.station_id = days.station_id AND run.day = days.day AND missing = needed) END AS needed_at
FROM days
"""

STATION_YEAR_OVER_YEAR_SQL = f"""
WITH h AS (SELECT start_station_id AS id, count(*) FILTER (WHERE date_trunc('month', started_at) = DATE '2023-10-01') AS n FROM ({sql.HISTORY_RIDES}) GROUP BY ALL),
c AS (SELECT start_station_id AS id, count(*) FILTER (WHERE date_trunc('month', started_at) = DATE '2024-10-01') AS n FROM ({sql.CURRENT_RIDES}) GROUP BY ALL)
SELECT CASE WHEN h.n IS NULL THEN c.id ELSE h.id END AS start_station_id, coalesce(h.n, 0) AS rides_before, coalesce(c.n, 0) AS rides_now,
       coalesce(c.n, 0) - coalesce(h.n, 0) AS change, (coalesce(c.n, 0) - h.n) / nullif(h.n, 0) AS growth,
       CASE WHEN h.n IS NULL THEN 'opened' WHEN c.n IS NULL THEN 'closed' ELSE 'open' END AS status
FROM h FULL JOIN c ON coalesce(h.id, 'no id') = coalesce(c.id, 'no id') WHERE coalesce(h.n, 0) + coalesce(c.n, 0) > 0
"""

RIDES_BY_WEATHER_SQL = f"""
WITH t AS (SELECT unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
o AS (SELECT *, date_trunc('hour', observed_at AT TIME ZONE 'UTC') AS hour FROM weather_observations),
w AS (SELECT hour, arg_max(temperature_c, (observed_at, obs_id)) FILTER (WHERE temperature_c IS NOT NULL AND NOT isnan(temperature_c)) AS temperature,
             bool_or(precipitation_mm > 0) FILTER (WHERE NOT isnan(precipitation_mm)) AS wet FROM o GROUP BY hour),
r AS (SELECT date_trunc('hour', started_at) AS hour, count(*) AS n FROM ({sql.HISTORY_RIDES}) GROUP BY ALL)
SELECT CAST(floor(temperature / 5) * 5 AS INTEGER) AS band_from, wet, count(*) AS hours, CAST(coalesce(sum(n), 0) AS BIGINT) AS rides,
       coalesce(sum(n), 0) / count(*) AS rides_per_hour
FROM t LEFT JOIN w USING (hour) LEFT JOIN r USING (hour) GROUP BY ALL
"""
