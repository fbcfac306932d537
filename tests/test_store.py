"""Merged rides are reused until their input changes."""

import pytest

from dockflow.plans.inputs import load_current, load_history
from dockflow.sources.rides import current_rides
from tests import handmade


def test_changed_input_is_merged_again(spark, tmp_path):
    base, table = str(tmp_path), str(tmp_path / "ride_current.parquet")
    raw = handmade.raw_current(spark)
    raw.where("ride_id <= '4'").write.parquet(f"{table}/part=1")
    assert load_current(spark, base).count() == 4
    first = load_current(spark, base).inputFiles()
    assert load_current(spark, base).inputFiles() == first
    raw.where("ride_id > '4'").write.parquet(f"{table}/part=2")
    assert load_current(spark, base).count() == 9
    assert not set(load_current(spark, base).inputFiles()) & set(first)


def test_other_time_zones_are_refused(spark, tmp_path):
    zoned = spark.newSession()
    zoned.conf.set("spark.sql.session.timeZone", "America/New_York")
    with pytest.raises(ValueError, match="America/New_York"):
        load_history(zoned, str(tmp_path))
    with pytest.raises(ValueError, match="America/New_York"):
        current_rides(handmade.raw_current(zoned))
