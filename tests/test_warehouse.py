"""Warehouse tables: setup, all-or-nothing loads, incremental runs."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_ROWS, golden_csv
from velostar.operators.cleaning import clean_trips
from velostar.operators.star import trips_fact
from velostar.plans import ingest
from velostar.plans.warehouse import LoadRejected, Warehouse
from velostar.schemas import RIDE_LOG_SCHEMA, STAR_TABLES
from velostar.sources.csv_trips import read_trip_csv


def test_setup_is_idempotent(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    first = [tuple(r) for r in wh.create().collect()]
    second = [tuple(r) for r in wh.create().collect()]
    assert first == second
    assert ("trips_fact", 10, "user_type", "varchar(50)") in first
    assert len(first) == sum(len(c) for c in STAR_TABLES.values())


# A fact row made up for the test.
def _fact_row(spark, user_type):
    return spark.createDataFrame(
        [("t1", "1.10", "2.10", None, None, "t1", "t1", 60, 1.0, user_type)],
        "trip_id string, start_station_id string, end_station_id string, start_time_id timestamp, end_time_id timestamp, "
        "user_id string, bike_id string, trip_duration_seconds int, trip_distance_km double, user_type string",
    )


def test_failed_load_exposes_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    users = spark.createDataFrame([("u1", 1990, "Unknown")], "user_id string, birth_year int, gender string")
    bad = _fact_row(spark, "x" * 51)
    report = wh.load({"users_dim": users, "trips_fact": bad}, "l1")
    assert {r["status"] for r in report.collect()} == {"rolled_back"}
    assert wh.read("users_dim").count() == 0 and wh.read("trips_fact").count() == 0
    with pytest.raises(LoadRejected):
        wh.load_or_raise({"users_dim": users, "trips_fact": bad}, "l1")


def test_same_load_id_twice_adds_nothing(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    good = _fact_row(spark, "Subscriber")
    wh.load({"trips_fact": good}, "l1")
    again = wh.load({"trips_fact": good}, "l1")
    assert {r["status"] for r in again.collect()} == {"committed"}
    assert wh.read("trips_fact").count() == 1


def test_uncommitted_write_is_invisible(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    wh._write("trips_fact", _fact_row(spark, "Subscriber"), "crashed")
    assert wh.read("trips_fact").count() == 0


def test_three_incremental_runs(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    files = ingest.FileLog(spark, f"{scratch}/files")
    incoming = f"{scratch}/incoming"
    import os

    os.makedirs(incoming)

    def arrive(name, rows):
        with open(f"{incoming}/{name}", "w") as fh:
            fh.write(golden_csv(rows))

    def raw():
        return read_trip_csv(spark, incoming).withColumn("file_name", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))

    arrive("202401-tripdata_1.csv", GOLDEN_ROWS[:4])
    ingest.ingest_new_files(raw(), wh, files, "run-1", f"{scratch}/staged")
    assert wh.read("trips_fact").count() == 2
    arrive("202401-tripdata_2.csv", [GOLDEN_ROWS[0], *GOLDEN_ROWS[4:]])
    ingest.ingest_new_files(raw(), wh, files, "run-2", f"{scratch}/staged")
    assert wh.read("trips_fact").count() == 5
    assert ingest.ingest_new_files(raw(), wh, files, "run-3", f"{scratch}/staged") == 0
    assert wh.read("trips_fact").count() == 5


def test_restart_under_the_same_id_loses_no_file(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    files = ingest.FileLog(spark, f"{scratch}/files")
    first = spark.createDataFrame([("a", "202401-tripdata_1.csv")], "ride_id string, file_name string")
    second = spark.createDataFrame([("b", "202401-tripdata_2.csv")], "ride_id string, file_name string")
    for c in (f for f in RIDE_LOG_SCHEMA if f.name not in ("ride_id", "file_name")):
        first, second = (d.withColumn(c.name, F.lit(None).cast(c.dataType)) for d in (first, second))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(files, "record", stop)
        with pytest.raises(InterruptedError):
            ingest.ingest_new_files(first, wh, files, "run", f"{scratch}/staged")
    both = first.unionByName(second)
    assert ingest.ingest_new_files(both, wh, files, "run", f"{scratch}/staged") == 2
    assert sorted(r.trip_id for r in wh.read("trips_fact").collect()) == ["a", "b"]
    assert ingest.ingest_new_files(both, wh, files, "run", f"{scratch}/staged") == 0


def test_a_run_reads_no_earlier_trips(spark, scratch, monkeypatch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    files = ingest.FileLog(spark, f"{scratch}/files")
    kinds = {f.name: f.dataType for f in RIDE_LOG_SCHEMA}

    def rides(ids, name):
        df = spark.createDataFrame([(i, name) for i in ids], "ride_id string, file_name string")
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in kinds.items()])

    wh.append("trips_fact", trips_fact(clean_trips(rides(["old"], ""))))
    asked = []
    read = wh.read
    monkeypatch.setattr(wh, "read", lambda table, load_ids=None: asked.append(load_ids) or read(table, load_ids))
    ingest.ingest_new_files(rides(["old", "a"], "202401-tripdata_1.csv"), wh, files, "run-1", f"{scratch}/staged")
    ingest.ingest_new_files(rides(["a", "b", "old"], "202402-tripdata_1.csv"), wh, files, "run-2", f"{scratch}/staged")
    # The first run looks into the one load from elsewhere, the second into none.
    assert [len(ids) for ids in asked] == [1, 0]
    assert sorted(r.trip_id for r in read("trips_fact").collect()) == ["a", "b", "old"]


def test_replace_switches_in_one_commit(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    wh.append("trips_fact", _fact_row(spark, "Subscriber"))
    wh.append("trips_fact", _fact_row(spark, "Subscriber"))
    assert wh.read("trips_fact").count() == 2
    wh.replace("trips_fact", wh.read("trips_fact").distinct())
    assert wh.read("trips_fact").count() == 1


def test_merge_is_idempotent(spark, scratch):
    from velostar.operators.repair import merge_fact

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    old = _fact_row(spark, "Customer").unionByName(_fact_row(spark, "Customer").withColumn("trip_id", F.lit("t2")))
    wh.append("trips_fact", old)
    wh.append("trips_fact", old)
    source = _fact_row(spark, "Subscriber")
    wh.replace("trips_fact", merge_fact(wh.read("trips_fact"), source))
    first = sorted(map(tuple, wh.read("trips_fact").collect()))
    wh.replace("trips_fact", merge_fact(wh.read("trips_fact"), source))
    assert sorted(map(tuple, wh.read("trips_fact").collect())) == first
    assert [r[-1] for r in first] == ["Subscriber", "Customer"]


def test_resume_after_commit_before_file_record(spark, scratch):
    import os

    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    files = ingest.FileLog(spark, f"{scratch}/files")
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    with open(f"{incoming}/202401-tripdata_1.csv", "w") as fh:
        fh.write(golden_csv(GOLDEN_ROWS))
    raw = read_trip_csv(spark, incoming).withColumn("file_name", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1))
    # A run that committed its trips but stopped before recording its files.
    rows = trips_fact(clean_trips(raw))
    wh.load_or_raise({"trips_fact": rows}, "run-a")
    assert files.seen().count() == 0
    ingest.ingest_new_files(raw, wh, files, "run-b", f"{scratch}/staged")
    assert wh.read("trips_fact").count() == 5
    assert wh.read("trips_fact").select("trip_id").distinct().count() == 5


def test_monthly_refresh_twice_and_missing_month(spark, scratch):
    from tests.fixtures import golden_zip

    arch = spark.createDataFrame([("202401-zone00-tripdata.zip", "202401", bytearray(golden_zip()))], "file_name string, year_month string, content binary")
    responses = spark.createDataFrame([], "lookup_id long, latitude double, longitude double, dt long, status int, body string, fetched_at timestamp")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    first = {r["table_name"]: (r["rows_offered"], r["status"]) for r in ingest.monthly_refresh(arch, responses, wh, f"{scratch}/m", "202401").collect()}
    assert first["trips_fact"] == (5, "committed") and first["stations_dim"] == (4, "committed")
    ingest.monthly_refresh(arch, responses, wh, f"{scratch}/m", "202401")
    assert wh.read("trips_fact").count() == 5
    empty = ingest.monthly_refresh(arch, responses, wh, f"{scratch}/m", "202402").collect()
    assert {(r["rows_offered"], r["status"]) for r in empty} == {(0, "committed")}


def test_refresh_of_a_folder_goes_on_after_a_rejected_month(spark, data_root, scratch):
    import io
    import os
    import zipfile

    os.makedirs(f"{scratch}/zips")
    for month, station in (("202401", "Alpha"), ("202402", "A" * 300), ("202403", "Alpha")):
        with zipfile.ZipFile(f"{scratch}/zips/{month}-tripdata.zip", "w") as archive:
            lines = golden_csv([GOLDEN_ROWS[0].replace("r1,", f"{month},").replace("Alpha", station)])
            archive.writestr(f"{month}-tripdata_1.csv", io.StringIO(lines).read())
    responses = spark.read.parquet(f"{data_root}/sf0.001/weather_responses.parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.create()
    for _ in range(2):
        report = ingest.refresh_archive_folder(spark, f"{scratch}/zips", responses, wh, f"{scratch}/runs").collect()
        assert len(report) == 18
        assert {r.year_month: r.status for r in report} == {"202401": "committed", "202402": "rolled_back", "202403": "committed"}
        assert sorted(r.trip_id for r in wh.read("trips_fact").collect()) == ["202401", "202403"]
    # The second run found all months loaded, so each one's count is that of the end.
    assert {r.rows_after for r in report if r.table_name == "trips_fact"} == {2}
