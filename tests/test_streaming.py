"""Streaming ingest: exactly once across stops, restarts and replays."""

from pathlib import Path

from pyspark.sql import functions as F

from velostar.schemas import FACT_COLUMNS, RIDE_LOG_SCHEMA
from velostar.streaming import archives as archive_stream
from velostar.streaming import trips

from tests.fixtures import golden_zip


# Trip rows made up for the test.
def _rows(file_name, ids, start="2024-01-05 08:00:00", station="1.10"):
    return [
        (i, "classic_bike", start, "2024-01-05 08:10:00", "A", station, "B", "2.10", 40.7, -73.9, 40.71, -73.91, "member", file_name)
        for i in ids
    ]


def _arrive(spark, folder, rows):
    df = spark.createDataFrame(rows, "ride_id string, rideable_type string, started_at string, ended_at string, "
                               "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
                               "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, file_name string")
    df = df.withColumn("started_at", F.col("started_at").cast("timestamp")).withColumn("ended_at", F.col("ended_at").cast("timestamp"))
    df.select(*[f.name for f in RIDE_LOG_SCHEMA.fields]).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_exactly_once_across_restarts(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    derived = [("station_counts", trips.station_counts_output), ("hourly", trips.hourly_output)]
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a", "b", "b", None]))
    trips.run_trip_ingest(spark, folder, root, derived)
    trips.run_trip_ingest(spark, folder, root, derived)
    _arrive(spark, folder, _rows("202402-tripdata_1.csv", ["b", "c"], start="2024-02-01 09:30:00", station="3.10"))
    trips.run_trip_ingest(spark, folder, root, derived)
    fact = trips.committed(spark, root, "fact")
    assert sorted(r["trip_id"] for r in fact.collect()) == ["a", "b", "c"]
    assert fact.filter(F.col("trip_id") == "b").first()["start_station_id"] == "1.10"
    counts = {r["start_station_id"]: r["trips"] for r in trips.station_counts(spark, root).collect()}
    assert counts == {"1.10": 2, "3.10": 1}
    assert trips.hourly_trips(spark, root).agg(F.sum("trips")).first()[0] == 3


def test_new_rides_are_stored_once(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a", "b"]))
    trips.run_trip_ingest(spark, folder, root, [("hourly", trips.hourly_output)])
    trips.run_trip_ingest(spark, folder, f"{root}_raw", raw_output=True)
    assert {p.name for p in Path(root).iterdir()} == {"_batches", "_checkpoint", "fact", "hourly"}
    assert {p.name for p in Path(f"{root}_raw").iterdir()} == {"_batches", "_checkpoint", "rides"}
    assert trips.committed(spark, root, "fact").columns == FACT_COLUMNS


def test_restart_replays_no_log_of_changes(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    for month in ("202401", "202402"):
        _arrive(spark, folder, _rows(f"{month}-tripdata_1.csv", ["a", month]))
        trips.run_trip_ingest(spark, folder, root, raw_output=True)
    state = [p.suffix for p in Path(f"{root}/_checkpoint/state").rglob("*") if not p.name.startswith(".")]
    assert ".zip" in state and ".changelog" not in state
    assert sorted(r.ride_id for r in trips.committed(spark, root, "rides").collect()) == ["202401", "202402", "a"]


def test_state_holds_ride_ids_alone(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a", "a", "b"]))
    trips.run_trip_ingest(spark, folder, root)
    state = spark.read.format("statestore").load(f"{root}/_checkpoint")
    assert sorted(r.ride_id for r in state.select("key.ride_id").collect()) == ["a", "b"]
    assert not [c for c in RIDE_LOG_SCHEMA.names if c != "ride_id" and c in state.schema.simpleString()]


def test_replayed_batch_is_skipped(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a", "b"]))
    handler = trips.trip_batch_handler(root)
    batch = spark.read.parquet(folder)
    handler(batch, 0)
    handler(batch, 0)
    assert trips.committed(spark, root, "fact").count() == 2


def test_failed_batch_attempt_is_redone(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a", "b"]))
    batch = spark.read.parquet(folder)
    # A first attempt that wrote its partition but stopped before the log.
    trips._write_partition(batch.select("ride_id").withColumnRenamed("ride_id", "trip_id"), f"{root}/fact", 0)
    assert trips.committed(spark, root, "fact").count() == 0
    trips.trip_batch_handler(root)(batch, 0)
    assert trips.committed(spark, root, "fact").count() == 2


def test_raw_dedup_stream_keeps_earliest_file(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_2.csv", ["a"], station="9.10") + _rows("202401-tripdata_1.csv", ["a"], station="8.10"))
    trips.run_trip_ingest(spark, folder, root, raw_output=True)
    row = trips.committed(spark, root, "rides").first()
    assert (row["file_name"], row["start_station_id"]) == ("202401-tripdata_1.csv", "8.10")


def test_archive_landing_once(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    arch = spark.createDataFrame([("202401-zone00-tripdata.zip", "202401", bytearray(golden_zip()))], archive_stream.ARCHIVE_SCHEMA)
    arch.coalesce(1).write.mode("append").parquet(folder)
    archive_stream.run_archive_landing(spark, folder, root)
    archive_stream.run_archive_landing(spark, folder, root)
    assert archive_stream.landed_lines(spark, root).count() == 9


def test_watermark_drops_late_rows(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["a"], start="2024-01-05 08:00:00"))
    trips.run_watermarked_hourly(spark, folder, root, "1 hour")
    _arrive(spark, folder, _rows("202401-tripdata_2.csv", ["b"], start="2024-01-05 12:00:00"))
    trips.run_watermarked_hourly(spark, folder, root, "1 hour")
    _arrive(spark, folder, _rows("202401-tripdata_3.csv", ["late"], start="2024-01-05 08:30:00"))
    trips.run_watermarked_hourly(spark, folder, root, "1 hour")
    _arrive(spark, folder, _rows("202401-tripdata_4.csv", ["c"], start="2024-01-05 20:00:00"))
    trips.run_watermarked_hourly(spark, folder, root, "1 hour")
    out = {(r["window_start"].hour, r["trips"]) for r in spark.read.parquet(f"{root}/hourly").collect()}
    assert (8, 1) in out
    assert (8, 2) not in out


def test_ride_dated_ahead_of_its_file_makes_no_other_late(spark, scratch):
    folder, root = f"{scratch}/in", f"{scratch}/out"
    _arrive(spark, folder, _rows("202401-tripdata_1.csv", ["ahead"], start="2024-06-29 08:00:00"))
    for day, name in (("2024-01-05", "202401-tripdata_2.csv"), ("2024-02-05", "202402-tripdata_1.csv"), ("2024-03-05", "202403-tripdata_1.csv")):
        _arrive(spark, folder, _rows(name, [day], start=f"{day} 08:00:00"))
        trips.run_watermarked_hourly(spark, folder, root)
    assert {r.window_start.month for r in spark.read.parquet(f"{root}/hourly").collect()} == {1, 2}
    assert [r.ride_id for r in spark.read.parquet(f"{root}/ahead").collect()] == ["ahead"]
