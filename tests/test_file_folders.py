"""Jobs run from the command line over folders of trip files as they arrive."""

import os
import sys

from velostar.__main__ import main

from tests.fixtures import golden_csv, golden_zip


def _run(monkeypatch, *args):
    monkeypatch.setattr(sys, "argv", ["velostar", *args])
    main()


def test_report_over_csv_files(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/ride_log")
    with open(f"{scratch}/ride_log/202401-tripdata_1.csv", "w", encoding="utf-8") as file:
        file.write(golden_csv())
    _run(monkeypatch, "late_row_report", scratch, "--out", f"{scratch}/late")
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/late").collect()] == ["202401-tripdata_1.csv"]
    _run(monkeypatch, "trips_per_station", scratch, "--out", f"{scratch}/trips")
    counts = {r[0]: r[1] for r in spark.read.parquet(f"{scratch}/trips").collect()}
    # Five rides: the earlier copy of r2 starts at 100.10.
    assert counts == {"100.10": 4, "200.10": 1}


def test_monthly_refresh_over_zip_files(spark, data_root, scratch, monkeypatch):
    os.makedirs(f"{scratch}/trip_archives")
    for month in ("202401", "202402"):
        with open(f"{scratch}/trip_archives/{month}-zone00-tripdata.zip", "wb") as file:
            file.write(golden_zip())
    for name in ("weather_responses", "loaded_trips", "loaded_stations"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(5).write.parquet(f"{scratch}/{name}.parquet")
    _run(monkeypatch, "archive_month_ingest", scratch, "--out", f"{scratch}/lines")
    assert spark.read.parquet(f"{scratch}/lines").groupBy("year_month").count().count() == 2
    _run(monkeypatch, "monthly_refresh", scratch, "--month", "202401", "--out", f"{scratch}/loads")
    loads = spark.read.parquet(f"{scratch}/loads").collect()
    assert len(loads) == 6 and {r["status"] for r in loads} == {"committed"}
