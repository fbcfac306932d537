"""Small invented inputs with known answers."""

from pyspark.sql import SparkSession

RAW_CURRENT_SCHEMA = (
    "ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
    "start_station_id string, start_lat double, start_lng double, end_lat double, end_lng double, "
    "member_casual string, ingested_at timestamp"
)

# Nine invented rides in the current layout.  2024-10-05 is a Saturday.
RIDES = [
    ("1", "electric_bike", "2024-10-05 08:00:00.250", "2024-10-05 08:10:30.250", "Central Ave & Central Plaza", "5905.10", 40.75, -73.99, 40.76, -73.99, "casual"),
    ("2", "electric_bike", "2024-10-06 08:30:00", "2024-10-06 08:50:00", "Central Ave & Central Plaza", "5905.10", 40.75, -73.99, 40.75, -73.98, "member"),
    ("3", "classic_bike", "2024-10-07 17:00:00", "2024-10-07 17:45:00", "Central Ave & Central Plaza", "5905.10", 40.75, -73.99, 40.75, -73.99, "casual"),
    ("4", "classic_bike", "2024-10-31 17:30:00", "2024-10-31 17:40:00", "Central Ave & Central Plaza", "5905.10", 40.75, -73.99, None, None, "member"),
    ("5", "docked_bike", "2024-10-08 03:00:00", "2024-10-08 03:05:00", "Central Ave & Central Plaza", "5905.10", 40.75, -73.99, 40.77, -73.99, "member"),
    ("6", "electric_bike", "2024-10-04 23:55:00", "2024-10-05 00:05:00", "Pier Rd", "6002.03", 40.6501, -73.95, 40.66, -73.95, "member"),
    ("7", "electric_bike", "2024-10-09 23:10:00", "2024-10-09 23:05:00", "Pier Rd", "6002.03", 40.6503, -73.95, 40.64, -73.95, "casual"),
    ("8", "classic_bike", "not a time", "2024-10-09 12:00:00", "Lake Loop", "7001.01", 40.80, -73.96, None, None, "casual"),
    ("9", "electric_bike", "2024-10-12 12:00:00", "2024-10-12 12:15:00", "", "", 40.62, -73.80, 40.63, -73.80, "member"),
]

# Invented zones: a rectangle, a polygon with a hole, a two-part multipolygon and a concave polygon.
ZONES = [
    (1, "Brooklyn", "Polygon", "[[[-74.05,40.60],[-73.90,40.60],[-73.90,40.72],[-74.05,40.72],[-74.05,40.60]]]"),
    (2, "Manhattan", "Polygon", "[[[-74.05,40.72],[-73.90,40.72],[-73.90,40.91],[-74.05,40.91],[-74.05,40.72]],"
     "[[-73.98,40.78],[-73.98,40.82],[-73.94,40.82],[-73.94,40.78],[-73.98,40.78]]]"),
    (3, "Queens", "MultiPolygon", "[[[[-73.90,40.66],[-73.75,40.66],[-73.75,40.79],[-73.90,40.79],[-73.90,40.66]]],"
     "[[[-73.88,40.60],[-73.75,40.60],[-73.75,40.64],[-73.88,40.64],[-73.88,40.60]]]]"),
    (4, "Bronx", "Polygon", "[[[-73.90,40.79],[-73.75,40.79],[-73.75,40.91],[-73.8231,40.8617],[-73.90,40.91],[-73.90,40.79]]]"),
]

TARIFF = [
    ("casual", "electric_bike", 4.79, 0.36),
    ("casual", "classic_bike", 4.79, 0.0),
    ("member", "electric_bike", 0.0, 0.24),
    ("member", "classic_bike", 0.0, 0.0),
]


def raw_current(spark: SparkSession):
    from datetime import datetime

    t = datetime(2024, 11, 1)
    rows = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], t) for r in RIDES]
    return spark.createDataFrame(rows, RAW_CURRENT_SCHEMA)


def zones(spark: SparkSession):
    return spark.createDataFrame(ZONES, "zone_id bigint, boro_name string, geometry_type string, coordinates string")


def tariff(spark: SparkSession):
    return spark.createDataFrame(TARIFF, "member_casual string, rideable_type string, bike_unlocks double, cost_per_min double")
