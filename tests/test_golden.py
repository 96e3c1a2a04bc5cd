"""The nine-line golden trip file, checked value by value."""

import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import golden_csv
from velostar.operators import analytics, star
from velostar.operators.cleaning import clean_trips
from velostar.sources.csv_trips import read_trip_csv


@pytest.fixture()
def golden(spark, scratch):
    path = f"{scratch}/202401-tripdata_1.csv"
    with open(path, "w") as fh:
        fh.write(golden_csv())
    return read_trip_csv(spark, path)


def test_counts(golden):
    clean = clean_trips(golden)
    assert golden.count() == 9
    assert clean.count() == 6
    assert star.trips_fact(clean).count() == 5
    assert star.stations_dim(clean).count() == 4
    assert star.users_dim(clean).count() == 6
    assert star.bikes_dim(clean).count() == 6
    assert star.time_dim(clean).count() == 6


def test_trip_values(spark, golden):
    fact = {r["trip_id"]: r for r in star.trips_fact(clean_trips(golden)).collect()}
    want = {
        "r1": (600, 1.394962, "Subscriber"),
        "r2": (1, 1.386114, "Customer"),
        "r3": (1200, 8666.503829, "Customer"),
        "r4": (-30, 0.0, "Customer"),
        "r5": (None, 5.809586, "Subscriber"),
    }
    for trip, (secs, km, kind) in want.items():
        r = fact[trip]
        assert r["trip_duration_seconds"] == secs
        assert math.isclose(round(r["trip_distance_km"], 6), km, abs_tol=1e-6)
        assert r["user_type"] == kind


def test_weekday_and_weekend(golden):
    tdim = star.time_dim(clean_trips(golden))
    got = {r["time_id"].strftime("%Y-%m-%d") if r["time_id"] else None: (r["day_of_week"], r["is_weekend"]) for r in tdim.collect()}
    assert got["2024-01-05"] == (5, False)
    assert got["2024-01-06"] == (6, True)
    assert got["2024-01-07"] == (7, True)
    assert got["2024-01-08"] == (1, False)
    assert got[None] == (None, False)


def test_the_two_queries(golden):
    fact = star.trips_fact(clean_trips(golden))
    top = [(r["start_station_id"], r["trips"], r["rank"]) for r in analytics.top_busiest_stations(fact).collect()]
    assert top == [("100.10", 4, 1), ("200.10", 1, 2)]
    avg = {r["user_type"]: round(r["avg_minutes"], 6) for r in analytics.avg_duration_by_user_type(fact).collect()}
    assert avg == {"Subscriber": 10.0, "Customer": 6.505556}


def test_station_ids_keep_trailing_zero(golden):
    ids = {r[0] for r in golden.select("start_station_id").distinct().collect()}
    assert "100.10" in ids


def test_conflicting_copy_keeps_earliest_start(golden):
    r2 = clean_trips(golden).filter(F.col("ride_id") == "r2").first()
    assert r2["start_station_id"] == "100.10"
    assert r2["start_lat"] == 40.7501


def test_strict_header_rejects_renamed_columns(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as fh:
        fh.write(golden_csv().replace("ride_id,", "trip,", 1))
    assert read_trip_csv(spark, path).count() == 9
    with pytest.raises(Exception):
        read_trip_csv(spark, path, strict_header=True).collect()


def test_time_series_with_and_without_dimension(golden):
    clean = clean_trips(golden)
    fact = star.trips_fact(clean)
    a = sorted(map(tuple, analytics.trip_time_series(fact).collect()), key=repr)
    b = sorted(map(tuple, analytics.trip_time_series(fact, star.time_dim(clean)).collect()), key=repr)
    assert a == b and len(a) == 5
