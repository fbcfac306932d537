"""Raw CSV lines: binding by header, quoting and the quarantine reasons."""

from datetime import datetime

from dockflow.sources import csv_load
from dockflow.sources.csv_lines import csv_quarantine, csv_rides

HIST = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,start_lat,start_lng,end_lat,end_lng,member_casual,boro_name"
CUR = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
ODD = "bike_dock_note,member_casual,end_lng,end_lat,start_lng,start_lat,start_station_id,start_station_name,ended_at,started_at,rideable_type,ride_id"

# Invented files: two layouts and a reordered one, with faulty lines.
FILES = {
    "tripdata/202301/a.csv": [
        HIST,
        'A1,classic_bike,1/5/2023 7:05,1/5/2023 7:15,"Smith, ""Jr"" St",101.5,40.7,-73.9,NA,,member,Brooklyn',
        "A2,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Main St,101.5,40.7,-73.9,40.71,-73.91,member",
        "",
        "   ",
        HIST,
        "A3,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Main St,101.5,n/a,-73.9,40.71,-73.91,member,Queens",
        "A4,classic_bike,7/4/23 9:15,,,,40.7,-73.9,40.71,-73.91,NA,",
    ],
    "tripdata/202410/b.csv": [
        CUR,
        "B1,electric_bike,2024-10-05 08:00:00.250,2024-10-05 08:10:30,Pier Rd,6002.03,40.65,-73.95,40.66,-73.95,casual",
    ],
    "tripdata/202302/c.csv": [
        ODD,
        ",member,-73.95,40.66,-73.95,40.65,6002.03,Pier Rd,2/1/2023 8:10,2/1/2023 8:00,classic_bike,C1",
    ],
}


def lines(spark):
    t = datetime(2024, 11, 1)
    rows = [(f, i + 1, text, t) for f, ls in FILES.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_number int, line string, landed_at timestamp")


def test_good_lines_bound_by_name(spark):
    rides = {r["ride_id"]: r for r in csv_rides(lines(spark)).collect()}
    assert set(rides) == {"A1", "A4", "B1", "C1"}
    a1 = rides["A1"]
    assert a1["start_station_name"] == 'Smith, "Jr" St'
    assert (a1["end_lat"], a1["end_lng"], a1["boro_name"], a1["month"]) == (None, None, "Brooklyn", "202301")
    assert a1["started_at"] == datetime(2023, 1, 5, 7, 5)
    a4 = rides["A4"]
    assert (a4["started_at"], a4["ended_at"], a4["start_station_id"], a4["member_casual"], a4["boro_name"]) == (None, None, "", None, "")
    b1 = rides["B1"]
    assert b1["boro_name"] is None and b1["started_at"] == datetime(2024, 10, 5, 8, 0, 0, 250000)
    c1 = rides["C1"]
    assert (c1["start_station_id"], c1["start_lat"], c1["end_lng"], c1["month"]) == ("6002.03", 40.65, -73.95, "202302")
    assert c1["ended_at"] == datetime(2023, 2, 1, 8, 10)


def test_quarantine_reasons(spark):
    q = {(r["file_name"], r["line_number"]): r["reason"] for r in csv_quarantine(lines(spark)).collect()}
    f = "tripdata/202301/a.csv"
    assert q == {(f, 3): "field_count", (f, 4): "blank", (f, 5): "blank", (f, 6): "header", (f, 7): "bad_number"}


def test_latest_landed_copy_per_ride(spark, tmp_path):
    from dockflow.sources.csv_load import load_csv_batch, read_latest_rides

    # Invented exports: ride R1 re-issued in a later file, R2 repeated in one
    # file, R3 in two files landed at the same time, and two rides without an id.
    early, late = datetime(2024, 11, 1), datetime(2024, 11, 2)
    files = {
        ("tripdata/202301/old.csv", early): [HIST, "R1,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Old St,1.0,40.7,-73.9,40.71,-73.91,member,Queens",
                                             "R2,classic_bike,1/5/2023 7:05,1/5/2023 7:15,First,1.0,40.7,-73.9,40.71,-73.91,member,Queens",
                                             "R2,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Second,1.0,40.7,-73.9,40.71,-73.91,member,Queens",
                                             "NA,classic_bike,1/5/2023 7:05,1/5/2023 7:15,No Id A,1.0,40.7,-73.9,40.71,-73.91,member,Queens",
                                             "R3,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Old Copy,1.0,40.7,-73.9,40.71,-73.91,member,Queens"],
        ("tripdata/202301/new.csv", late): [HIST, "R1,classic_bike,1/5/2023 7:05,1/5/2023 7:20,New St,1.0,40.7,-73.9,40.71,-73.91,member,Queens",
                                            "NA,classic_bike,1/5/2023 7:05,1/5/2023 7:15,No Id B,1.0,40.7,-73.9,40.71,-73.91,member,Queens"],
        ("tripdata/202301/pal.csv", early): [HIST, "R3,classic_bike,1/5/2023 7:05,1/5/2023 7:15,Pal Copy,1.0,40.7,-73.9,40.71,-73.91,member,Queens"],
    }
    rows = [(f, i + 1, text, t) for (f, t), ls in files.items() for i, text in enumerate(ls)]
    df = spark.createDataFrame(rows, "file_name string, line_number int, line string, landed_at timestamp")
    out = str(tmp_path / "load")
    load_csv_batch(df, out, "one")
    got = read_latest_rides(spark, out).collect()
    assert len(got) == 5
    by_id = {r["ride_id"]: r for r in got if r["ride_id"] is not None}
    assert by_id["R1"]["start_station_name"] == "New St" and by_id["R1"]["landed_at"] == late
    assert by_id["R2"]["start_station_name"] == "Second"
    assert by_id["R3"]["start_station_name"] == "Pal Copy"
    assert sorted(r["start_station_name"] for r in got if r["ride_id"] is None) == ["No Id A", "No Id B"]


def test_replaced_input_gives_exactly_its_own_lines(spark, tmp_path):
    from dockflow.plans import csv

    table = str(tmp_path / "ride_csv_lines.parquet")
    for wanted in ({"A1", "A4", "B1", "C1"}, {"B1"}):
        rows = lines(spark) if len(wanted) > 1 else lines(spark).where("file_name LIKE '%b.csv'")
        rows.write.mode("overwrite").parquet(table)
        for _ in range(2):
            assert sorted(r["ride_id"] for r in csv.csv_rides(spark, str(tmp_path)).collect()) == sorted(wanted)


def test_line_ranges_cover_exactly_the_lines(spark):
    numbers = [*range(1, 2500), 2600, 2601, 5000]
    table = spark.createDataFrame([(f, n) for f in "ab" for n in numbers if f == "a" or n != 7], "file_name string, line_number int")
    ranges = csv_load._line_ranges(table).collect()
    for f, expected in (("a", numbers), ("b", [n for n in numbers if n != 7])):
        assert sorted(n for r in ranges if r["file_name"] == f for n in range(r["first"], r["last"] + 1)) == expected
    assert len([r for r in ranges if r["file_name"] == "a"]) == 3 + 502  # three stretches are whole; one has a gap, so each of its lines counts


def test_a_load_reads_nothing_of_other_files(spark, tmp_path):
    """Everything that earlier loads wrote about other files is damaged on purpose; a later load must not notice."""
    out = str(tmp_path)
    first = lines(spark).where("file_name LIKE '%a.csv'")
    csv_load.load_csv_batch(first, out, 1)
    bucket = first.select(csv_load._bucket()).first()["bucket"]
    assert lines(spark).where("file_name LIKE '%b.csv'").select(csv_load._bucket()).first()["bucket"] != bucket
    damaged = 0
    for table in ("rides", "quarantine", "headers", "loaded"):
        for part in (tmp_path / table).rglob("*.parquet"):
            part.write_bytes(b"damaged on purpose")
            (part.parent / f".{part.name}.crc").unlink(missing_ok=True)
            damaged += 1
    assert damaged >= 4
    tally = csv_load.load_csv_batch(lines(spark).where("file_name LIKE '%b.csv'"), out, 2)
    assert [(r["good_lines"], r["rejected_lines"]) for r in tally.collect()] == [(1, 0)]
