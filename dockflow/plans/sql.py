"""DuckDB SQL that states the results of the jobs, used to test them.

The fragments below type the ride tables the same way the Spark readers do;
the per-query SQL constants next to each job compose them.  They run over the
input tables registered as views under their own names.
"""

HISTORY_TIME = (
    r"CASE WHEN regexp_full_match({c}, '\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}(:\d{{2}})?') "
    r"THEN coalesce(try_strptime({c}, '%m/%d/%Y %H:%M:%S'), try_strptime({c}, '%m/%d/%Y %H:%M')) END"
)
CURRENT_TIME = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?') "
    r"THEN coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({c}, '%Y-%m-%d %H:%M:%S')) END"
)


def _ride_select(time_expr: str, extra: str) -> str:
    coord = "CASE WHEN NOT isnan({c}) THEN {c} END AS {c}"
    return (
        "SELECT NULLIF(ride_id, 'NA') AS ride_id, NULLIF(rideable_type, 'NA') AS rideable_type, "
        + time_expr.format(c="started_at") + " AS started_at, "
        + time_expr.format(c="ended_at") + " AS ended_at, "
        "NULLIF(start_station_id, 'NA') AS start_station_id, NULLIF(start_station_name, 'NA') AS start_station_name, "
        + ", ".join(coord.format(c=c) for c in ("start_lat", "start_lng", "end_lat", "end_lng"))
        + ", NULLIF(member_casual, 'NA') AS member_casual, " + extra
    )


# Typed history rides, one row per ride id.
HISTORY_RIDES = (
    _ride_select(HISTORY_TIME, "NULLIF(boro_name, 'NA') AS boro_name")
    + " FROM ride_history QUALIFY row_number() OVER (PARTITION BY ride_id) = 1"
)

# Typed current rides, the latest delivery per ride id.
CURRENT_RIDES = (
    _ride_select(CURRENT_TIME, "ingested_at")
    + " FROM ride_current QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) = 1"
)


def distance(lat1="start_lat", lng1="start_lng", lat2="end_lat", lng2="end_lng", radius=6378137.0) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lng2} - {lng1}) / 2), 2))"
    )
    return f"(2 * {radius} * asin(sqrt(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)))"


ENRICH = (
    "SELECT *, " + distance() + " AS distance, CAST(hour(started_at) AS INTEGER) AS hour, "
    "dayofweek(started_at) IN (0, 6) AS is_weekend FROM {src}"
)

# Zone polygons: one row per polygon part with its rings.
ZONE_POLYGONS = """
SELECT zone_id, boro_name, CAST(part AS INTEGER) AS part, rings,
       list_min([v[1] FOR v IN flatten(rings)]) AS min_lng,
       list_min([v[2] FOR v IN flatten(rings)]) AS min_lat,
       list_max([v[1] FOR v IN flatten(rings)]) AS max_lng,
       list_max([v[2] FOR v IN flatten(rings)]) AS max_lat
FROM (
  SELECT zone_id, boro_name, unnest(generate_series(1, len(polys))) AS part, unnest(polys) AS rings
  FROM (
    SELECT zone_id, boro_name,
           CASE WHEN geometry_type = 'MultiPolygon' THEN CAST(coordinates AS DOUBLE[][][][])
                ELSE [CAST(coordinates AS DOUBLE[][][])] END AS polys
    FROM zone_shapes))
"""


def profile_sql(src: str, keys: list) -> str:
    """Profile measures per ``keys`` over the enriched rides CTE ``src``."""
    k = ", ".join(keys)
    join = " AND ".join(f"e.{c} IS NOT DISTINCT FROM pk.{c}" for c in keys)
    return f"""
SELECT {", ".join("e." + c for c in keys)},
       CAST(count(*) AS BIGINT) AS total_rides,
       avg(e.distance) AS avg_distance,
       CAST(count(*) FILTER (WHERE e.member_casual = 'casual') AS BIGINT) AS casual_rides,
       CAST(count(*) FILTER (WHERE e.member_casual = 'member') AS BIGINT) AS member_rides,
       CAST(any_value(pk.peak_hour) AS INTEGER) AS peak_hour,
       CAST(count(*) FILTER (WHERE e.is_weekend) AS BIGINT) AS rides_weekend,
       avg(e.start_lat) AS start_lat,
       avg(e.start_lng) AS start_lng
FROM {src} e LEFT JOIN (
  SELECT {k}, hour AS peak_hour FROM (
    SELECT {k}, hour, count(*) AS n FROM {src} WHERE hour IS NOT NULL GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY {k} ORDER BY n DESC, hour) = 1
) pk ON {join}
GROUP BY {", ".join("e." + c for c in keys)}
"""


def point_in_zone(lng: str, lat: str) -> str:
    """Lowest borough whose polygon holds the point by the even-odd ray test."""
    return f"""(
  SELECT min(z.boro_name) FROM ({ZONE_POLYGONS}) z
  WHERE {lng} BETWEEN z.min_lng AND z.max_lng AND {lat} BETWEEN z.min_lat AND z.max_lat
    AND list_sum([
      len(list_filter(generate_series(1, len(r) - 1),
        lambda i: ((r[i][2] > {lat}) != (r[i + 1][2] > {lat}))
             AND {lng} < r[i][1] + ({lat} - r[i][2]) * (r[i + 1][1] - r[i][1]) / (r[i + 1][2] - r[i][2])))
      FOR r IN z.rings]) % 2 = 1)"""


# Current station centroids and their zones.
STATION_ZONES = f"""
WITH c AS ({CURRENT_RIDES}),
cen AS (SELECT start_station_id, avg(start_lng) AS lng, avg(start_lat) AS lat FROM c GROUP BY start_station_id)
SELECT start_station_id, lng, lat, {point_in_zone("cen.lng", "cen.lat")} AS boro_name FROM cen
"""

# Current rides with the borough of their station.
CURRENT_WITH_ZONE = f"""
SELECT c.*, z.boro_name FROM ({CURRENT_RIDES}) c
LEFT JOIN ({STATION_ZONES}) z ON c.start_station_id IS NOT DISTINCT FROM z.start_station_id
"""

PROFILE_KEYS = ["start_station_id", "start_station_name", "boro_name"]

# Per current (station id, name, borough): the profile measures.
CURRENT_PROFILE = (
    f"WITH cz AS ({CURRENT_WITH_ZONE}), e AS ({ENRICH.format(src='cz')}) "
    + profile_sql("e", PROFILE_KEYS)
)

# Per history station id: the profile measures.
HISTORY_PROFILE = f"WITH h AS ({HISTORY_RIDES}), e AS ({ENRICH.format(src='h')}) " + profile_sql("e", ["start_station_id"])

# Current rides priced by the tariff.
RIDE_COSTS = f"""
SELECT c.*, t.bike_unlocks, t.cost_per_min,
       (epoch_us(c.ended_at) - epoch_us(c.started_at)) / 60000000.0 AS total_time,
       t.bike_unlocks + t.cost_per_min * ((epoch_us(c.ended_at) - epoch_us(c.started_at)) / 60000000.0) AS cost
FROM ({CURRENT_RIDES}) c
LEFT JOIN (SELECT DISTINCT member_casual, rideable_type, bike_unlocks, cost_per_min FROM ride_tariff) t
  ON c.member_casual = t.member_casual AND c.rideable_type = t.rideable_type
"""
