"""Jobs over raw trip CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.plans import sql
from dockflow.sources.csv_lines import csv_quarantine as quarantine_lines
from dockflow.sources.csv_load import load_csv_batch, read_latest_rides, read_loaded_rides
from dockflow.sources.rides import read_table
from dockflow.store import kept_folder, mark_complete


def _load(spark: SparkSession, base_dir: str) -> str:
    """The folder of the ride table that holds exactly the lines in ``base_dir``, loaded unless an earlier job has."""
    out, complete = kept_folder(spark, "csv-rides", base_dir, ["ride_csv_lines"], {})
    if not complete:
        load_csv_batch(read_table(spark, base_dir, "ride_csv_lines"), out, "all")
        mark_complete(spark, out)
    return out


def csv_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rides of every good CSV line, loaded into the month-partitioned ride table.

    Rejected lines go to the quarantine beside it.  The same input is loaded
    once; changed input gets a table of its own.  Files that keep arriving are
    the business of ``streaming.jobs.csv_file_stream``.
    """
    return read_loaded_rides(spark, _load(spark, base_dir))


def csv_rides_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed CSV rides as one row per ride id across all files, the latest landed file winning."""
    return read_latest_rides(spark, _load(spark, base_dir))


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw CSV lines that cannot be read, with the first reason that applies."""
    return quarantine_lines(read_table(spark, base_dir, "ride_csv_lines"))


# ---------------------------------------------------------------- DuckDB SQL of the results

# Fields of a line: each is a quoted field (doubled quotes inside) or plain text, followed by a comma.
_FIELDS = (
    "[CASE WHEN regexp_full_match(x, '\".*\"') AND len(x) >= 2 THEN replace(substr(x, 2, len(x) - 2), '\"\"', '\"') ELSE x END "
    "FOR x IN regexp_extract_all({c} || ',', '(\"(?:[^\"]|\"\")*\"|[^,\"]*),', 1)]"
)
_NUM = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _f(name: str) -> str:
    return f"f[list_position(hf, '{name}')]"


_PARSED = f"""
WITH hd AS (SELECT file_name, line AS header, {_FIELDS.format(c='line')} AS hf FROM ride_csv_lines WHERE line_number = 1),
d AS (SELECT l.file_name, l.line_number, l.line, hd.header, hd.hf, {_FIELDS.format(c='l.line')} AS f
      FROM ride_csv_lines l LEFT JOIN hd ON l.file_name = hd.file_name WHERE l.line_number > 1),
p AS (SELECT *, CASE
        WHEN regexp_full_match(line, '\\s*') THEN 'blank'
        WHEN line = header THEN 'header'
        WHEN hf IS NULL OR len(f) <> len(hf) THEN 'field_count'
        WHEN NOT ({" AND ".join(f"coalesce({_f(c)} IN ('', 'NA') OR regexp_full_match({_f(c)}, '{_NUM}'), true)" for c in ("start_lat", "start_lng", "end_lat", "end_lng"))}) THEN 'bad_number'
      END AS reason FROM d)
"""

CSV_QUARANTINE_SQL = _PARSED + "SELECT file_name, CAST(line_number AS INTEGER) AS line_number, reason, line FROM p WHERE reason IS NOT NULL"


def _text(c: str) -> str:
    return f"NULLIF({_f(c)}, 'NA') AS {c}"


def _time(c: str) -> str:
    v = _f(c)
    return f"coalesce({sql.HISTORY_TIME.format(c=v)}, {sql.CURRENT_TIME.format(c=v)}) AS {c}"


def _num(c: str) -> str:
    v = _f(c)
    return f"CASE WHEN {v} NOT IN ('', 'NA') THEN CAST({v} AS DOUBLE) END AS {c}"


CSV_RIDES_SQL = (
    _PARSED
    + "SELECT file_name, CAST(line_number AS INTEGER) AS line_number, regexp_extract(file_name, '(?:^|/)(\\d{6})/[^/]*$', 1) AS month, "
    + ", ".join(
        [_text("ride_id"), _text("rideable_type"), _time("started_at"), _time("ended_at"), _text("start_station_id"),
         _text("start_station_name"), _num("start_lat"), _num("start_lng"), _num("end_lat"), _num("end_lng"),
         _text("member_casual"), _text("boro_name")]
    )
    + " FROM p WHERE reason IS NULL"
)

CSV_FILE_STREAM_SQL = (
    _PARSED
    + """SELECT l.file_name, l.landed_at, CAST(count(*) FILTER (WHERE p.reason IS NULL) AS BIGINT) AS good_lines,
       CAST(count(*) FILTER (WHERE p.reason IS NOT NULL) AS BIGINT) AS rejected_lines
FROM (SELECT file_name, min(landed_at) AS landed_at FROM ride_csv_lines GROUP BY file_name) l
LEFT JOIN p ON l.file_name = p.file_name GROUP BY l.file_name, l.landed_at"""
)

CSV_RIDES_DEDUP_SQL = f"""
WITH r AS ({CSV_RIDES_SQL}),
f AS (SELECT file_name, min(landed_at) AS landed_at FROM ride_csv_lines GROUP BY file_name),
j AS (SELECT r.*, f.landed_at FROM r LEFT JOIN f USING (file_name)),
n AS (SELECT *, row_number() OVER (
        PARTITION BY ride_id, CASE WHEN ride_id IS NULL THEN file_name END, CASE WHEN ride_id IS NULL THEN line_number END
        ORDER BY landed_at DESC NULLS LAST, file_name DESC, line_number DESC) AS rn FROM j)
SELECT ride_id, file_name, line_number, month, rideable_type, started_at, ended_at, start_station_id, start_station_name,
       start_lat, start_lng, end_lat, end_lng, member_casual, boro_name, landed_at
FROM n WHERE rn = 1
"""
