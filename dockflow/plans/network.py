"""The station network: names over time, traffic between stations, and outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.operators import flows, spells
from dockflow.plans import sql
from dockflow.plans.inputs import load_current, load_history
from dockflow.plans.trends import station_moves
from dockflow.sources.rides import read_table


def station_name_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which name each station carried from when to when, over all history and current rides."""
    columns = ["start_station_id", "start_station_name", "started_at"]
    return spells.name_history(load_history(spark, base_dir).select(*columns).union(load_current(spark, base_dir).select(*columns)))


def station_to_station_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current rides go from each station to each other one, and how long they usually take."""
    rides = load_current(spark, base_dir, ("start_station_id", "started_at", "ended_at"))
    return flows.rides_between_stations(rides, read_table(spark, base_dir, "ride_returns"))


def station_outages(spark: SparkSession, base_dir: str, month: str = "2024-10", least_missed: float = 7.0) -> DataFrame:
    """Stretches of ``month`` in which a station let no bike go though it usually lets ``least_missed`` or more."""
    return spells.outages(station_moves(spark, base_dir), month, least_missed)


# ---------------------------------------------------------------- DuckDB SQL of the results

STATION_NAME_HISTORY_SQL = f"""
WITH r AS (
  SELECT start_station_id AS station_id, trim(start_station_name, ' ') AS station_name, started_at FROM ({sql.HISTORY_RIDES})
  UNION ALL SELECT start_station_id, trim(start_station_name, ' '), started_at FROM ({sql.CURRENT_RIDES})),
k AS (SELECT *, lag(station_name) OVER w IS DISTINCT FROM station_name AS changed FROM r
      WHERE station_id <> '' AND station_name <> '' AND started_at IS NOT NULL WINDOW w AS (PARTITION BY station_id ORDER BY started_at, station_name)),
v AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY station_id ORDER BY started_at, station_name ROWS UNBOUNDED PRECEDING) AS version FROM k),
s AS (SELECT station_id, version, station_name, min(started_at) AS valid_from, count(*) AS rides FROM v GROUP BY ALL)
SELECT station_id, CAST(version AS INTEGER) AS version, station_name, valid_from,
       lead(valid_from) OVER (PARTITION BY station_id ORDER BY version) AS valid_to, rides
FROM s
"""

_ENDS = "(SELECT ride_id, end_station_id FROM ride_returns QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) = 1)"

STATION_TO_STATION_RIDES_SQL = f"""
SELECT start_station_id AS from_station_id, end_station_id AS to_station_id, count(*) AS rides,
       median((epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0) AS median_minutes
FROM ({sql.CURRENT_RIDES}) JOIN {_ENDS} USING (ride_id)
WHERE start_station_id <> '' AND end_station_id NOT IN ('', 'NA') GROUP BY ALL
"""

STATION_OUTAGES_SQL = f"""
WITH c AS ({sql.CURRENT_RIDES}),
d AS (SELECT start_station_id AS station_id, started_at AS moment FROM c
      WHERE start_station_id <> '' AND started_at >= TIMESTAMP '2024-10-01' AND started_at < TIMESTAMP '2024-11-01'),
a AS (SELECT end_station_id AS station_id, ended_at AS moment FROM c JOIN {_ENDS} USING (ride_id)),
u AS (SELECT station_id, hour(moment) AS hod, count(*) / 31.0 AS rate FROM d GROUP BY ALL),
g AS (SELECT station_id, lag(moment) OVER (PARTITION BY station_id ORDER BY moment) AS silent_from, moment AS silent_to FROM d),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-10-01', TIMESTAMP '2024-10-31 23:00:00', INTERVAL 1 HOUR)) AS hour),
m AS (SELECT g.station_id, silent_from, silent_to,
             sum(rate * (epoch_us(least(silent_to, hour + INTERVAL 1 HOUR)) - epoch_us(greatest(silent_from, hour))) / 3.6e9) AS missed_rides
      FROM g JOIN h ON hour < silent_to AND hour + INTERVAL 1 HOUR > silent_from JOIN u ON u.station_id = g.station_id AND hod = hour(hour) GROUP BY ALL)
SELECT *, (SELECT count(*) FROM a WHERE a.station_id = m.station_id AND moment > silent_from AND moment < silent_to) AS arrivals
FROM m WHERE missed_rides >= 7
"""
