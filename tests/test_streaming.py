"""Streaming jobs: a stop and restart gives the same table as the batch job."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from dockflow.plans.inputs import load_zones
from dockflow.sources.csv_load import read_loaded_rides
from dockflow.sources.rides import current_rides, read_table
from dockflow.streaming import jobs
from dockflow.operators import profile, spatial
from tests.conftest import data_dir


def _land(df, key, folder):
    df.withColumn("landing_key", key).repartition("landing_key").write.mode("append").partitionBy("landing_key").parquet(folder)


def test_delivery_stream_restart_equals_batch(spark):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, "ride_current")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    day = F.date_format("ingested_at", "yyyyMMdd")
    cut = raw.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    _land(raw.where(F.unix_micros("ingested_at") <= cut), day, landing)
    first = jobs.ride_delivery_stream(spark, landing, os.path.join(work, "job"), files_per_batch=3)
    assert first.count() > 0
    _land(raw.where(F.unix_micros("ingested_at") > cut), day, landing)
    final = jobs.ride_delivery_stream(spark, landing, os.path.join(work, "job"), files_per_batch=3)
    batch = current_rides(raw)
    assert final.count() == batch.count()
    assert final.exceptAll(batch).count() == 0 and batch.exceptAll(final).count() == 0
    # Running again with nothing new landed changes nothing.
    again = jobs.ride_delivery_stream(spark, landing, os.path.join(work, "job"))
    assert again.exceptAll(batch).count() == 0 and again.count() == batch.count()


def test_profile_stream_equals_batch(spark):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, "ride_current")
    polys = load_zones(spark, base)
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    day = F.date_format("ingested_at", "yyyyMMdd")
    cut = raw.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    _land(raw.where(F.unix_micros("ingested_at") <= cut), day, landing)
    jobs.current_profile_stream(spark, landing, polys, os.path.join(work, "job"), files_per_batch=6)
    # The job stops here and starts again when the rest has landed.
    _land(raw.where(F.unix_micros("ingested_at") > cut), day, landing)
    streamed = jobs.current_profile_stream(spark, landing, polys, os.path.join(work, "job"), files_per_batch=6)
    rides = current_rides(raw)
    zones = spatial.station_zones(spatial.station_centroids(rides), polys)
    batch = profile.station_profile(spatial.rides_with_zone(rides, zones), ["start_station_id", "start_station_name", "boro_name"])
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_csv_stream_loads_each_file_once(spark):
    base = data_dir("sf0.001")
    raw = read_table(spark, base, "ride_csv_lines")
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    key = F.regexp_replace("file_name", "[^A-Za-z0-9]", "_")
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    half = set(files[: len(files) // 2])
    _land(raw.where(F.col("file_name").isin(*half)), key, landing)
    jobs.csv_file_stream(spark, landing, os.path.join(work, "job"))
    _land(raw.where(~F.col("file_name").isin(*half)), key, landing)
    # One file lands a second time; it must not be loaded again.
    _land(raw.where(F.col("file_name") == files[0]), F.concat(key, F.lit("_again")), landing)
    tally = jobs.csv_file_stream(spark, landing, os.path.join(work, "job"))
    assert sorted(r[0] for r in tally.collect()) == files
    from dockflow.sources.csv_load import read_loaded_rides, read_quarantine
    from dockflow.sources.csv_lines import csv_quarantine, csv_rides

    loaded = read_loaded_rides(spark, os.path.join(work, "job"))
    assert loaded.count() == csv_rides(raw).count()
    assert loaded.exceptAll(csv_rides(raw)).count() == 0
    assert read_quarantine(spark, os.path.join(work, "job")).exceptAll(csv_quarantine(raw)).count() == 0


def test_small_csv_files_share_a_batch(spark, tmp_path):
    """Six made-up files of two lines land as files of their own and are loaded in one micro-batch."""
    lines = [(f"{f}.csv", n, "ride_id,start_lat" if n == 1 else f"r{f},40.5", datetime(2024, 10, 2)) for f in range(6) for n in (1, 2)]
    for low in range(0, 12, 2):
        spark.createDataFrame(lines[low : low + 2], jobs.CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    tally = jobs.csv_file_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=None, bytes_per_batch=1 << 20)
    assert [tuple(r) for r in tally.orderBy("file_name").select("file_name", "good_lines", "rejected_lines").collect()] == [(f"{f}.csv", 1, 0) for f in range(6)]
    assert [p.name for p in (tmp_path / "out" / "files").glob("batch=*")] == ["batch=0"]


@pytest.mark.parametrize("header_last", [False, True])
def test_csv_file_landing_in_parts_and_twice(spark, tmp_path, header_last):
    """A made-up file of 20 lines in two parts, both landing twice."""
    header = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
    ride = "2024-10-01 08:00:00,2024-10-01 08:10:00,A,1.0,40.1,-73.9,40.2,-73.8,member"
    lines = [("a.csv", i + 1, header if i == 0 else f"r{i},classic_bike,{ride}", datetime(2024, 10, 2)) for i in range(21)]
    parts = [lines[:11], lines[11:]][:: -1 if header_last else 1]
    for part in parts + parts[:1]:
        spark.createDataFrame(part, jobs.CSV_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        tally = jobs.csv_file_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    row = tally.first()
    assert (tally.count(), row["good_lines"], row["rejected_lines"]) == (1, 20, 0)
    assert read_loaded_rides(spark, str(tmp_path / "out")).count() == 20
