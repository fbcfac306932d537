"""Raw trip CSV files, held as one row per text line, to typed rides.

Files come in several layouts; each file's first line is its header and the
columns of its data lines are bound by header name.  Lines that cannot be read
are not dropped silently: they go to a quarantine with the first reason that
applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.times import parse_any_ride_time

# A comma splits fields only outside quotes, i.e. when an even number of
# quote characters follows it up to the end of the line.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
MONTH_PATTERN = r"(?:^|/)(\d{6})/[^/]*$"

TEXT_FIELDS = ["ride_id", "rideable_type", "start_station_id", "start_station_name", "member_casual", "boro_name"]
TIME_FIELDS = ["started_at", "ended_at"]
COORD_FIELDS = ["start_lat", "start_lng", "end_lat", "end_lng"]

RIDE_OUTPUT = [
    "file_name",
    "line_number",
    "month",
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
    "boro_name",
]
QUARANTINE_OUTPUT = ["file_name", "line_number", "reason", "line"]


def split_fields(line: Column) -> Column:
    """CSV fields of a line: quotes removed, a doubled quote inside quotes is one quote."""
    raw = F.split(line, FIELD_SPLIT, -1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def _field(name: str) -> Column:
    idx = F.array_position(F.col("_header_fields"), F.lit(name)).cast("int")
    return F.when(idx > 0, F.element_at(F.col("_fields"), idx))


def _number_ok(value: Column) -> Column:
    return value.isNull() | value.isin("", "NA") | value.rlike(NUMBER_PATTERN)


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its split fields and its reason for rejection.

    ``reason`` is NULL for a good line, else the first of ``blank``,
    ``header``, ``field_count`` and ``bad_number`` that applies.  Headers are
    found as line 1 of each file and joined back by ``file_name``; adaptive
    execution splits the join if one file holds most lines.
    """
    headers = lines.where(F.col("line_number") == 1).select(
        "file_name", F.col("line").alias("_header"), split_fields(F.col("line")).alias("_header_fields")
    )
    data = lines.where(F.col("line_number") > 1).join(headers, "file_name", "left")
    data = data.withColumn("_fields", split_fields(F.col("line")))
    coords_ok = None
    for c in COORD_FIELDS:
        ok = _number_ok(_field(c))
        coords_ok = ok if coords_ok is None else coords_ok & ok
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("blank"))
        .when(F.col("line") == F.col("_header"), F.lit("header"))
        .when(
            F.col("_header_fields").isNull() | (F.size("_fields") != F.size("_header_fields")),
            F.lit("field_count"),
        )
        .when(~coords_ok, F.lit("bad_number"))
    )
    return data.withColumn("reason", reason)


def _typed_line() -> list:
    cols = [
        "file_name",
        F.col("line_number").cast("int").alias("line_number"),
        F.regexp_extract("file_name", MONTH_PATTERN, 1).alias("month"),
    ]
    out = {}
    for c in TEXT_FIELDS:
        v = _field(c)
        out[c] = F.when(v != F.lit("NA"), v).alias(c)
    for c in TIME_FIELDS:
        out[c] = parse_any_ride_time(_field(c)).alias(c)
    for c in COORD_FIELDS:
        v = _field(c)
        out[c] = F.when(~v.isin("", "NA"), v.cast("double")).alias(c)
    return cols + [out[c] for c in RIDE_OUTPUT[3:]]


def csv_rides(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Typed rides of the good lines, one row per line; repeated ride ids are kept."""
    parsed = parse_csv_lines(lines) if parsed is None else parsed
    return parsed.where(F.col("reason").isNull()).select(*_typed_line())


def csv_quarantine(lines: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Rejected data lines with their reason; header lines at line 1 never appear."""
    parsed = parse_csv_lines(lines) if parsed is None else parsed
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", F.col("line_number").cast("int").alias("line_number"), "reason", "line"
    )
