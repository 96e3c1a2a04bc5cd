"""Properties of distances, dedup and the star join."""

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostar.functions.geo import haversine_km
from velostar.operators.dedup import dedup_rides
from velostar.schemas import RIDE_LOG_SCHEMA


def _km(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    return [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]


def test_known_distances(spark):
    got = _km(spark, [(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (40.75, -73.99, 40.75, -73.99)])
    assert round(got[0], 6) == 111.194927
    assert round(got[1], 6) == 20015.086796
    assert got[2] == 0.0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(*[st.floats(-90, 90), st.floats(-180, 180)] * 2), min_size=1, max_size=20))
def test_distance_symmetric_and_bounded(spark, pts):
    forward = _km(spark, pts)
    backward = _km(spark, [(c, d, a, b) for a, b, c, d in pts])
    for f, b in zip(forward, backward):
        assert 0.0 <= f <= 20015.0868
        assert math.isclose(f, b, rel_tol=1e-9, abs_tol=1e-9)


# Random raw rows made up for the test, with NULL ids, NaN and repeated keys.
def _raw_rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rid = None if i % 37 == 0 else f"R{rnd.randrange(60):03d}"
        lat = rnd.choice([None, float("nan"), 40.7 + rnd.random() / 10])
        rows.append(
            (
                rid,
                rnd.choice(["classic_bike", "electric_bike", None]),
                None,
                None,
                rnd.choice(["A", "a", " A", None]),
                rnd.choice(["1.10", "2.10", None]),
                None,
                None,
                lat,
                -73.9,
                None,
                None,
                rnd.choice(["member", "casual", None]),
                f"2024010{rnd.randrange(1, 4)}-tripdata_1.csv",
            )
        )
    return rows


def test_dedup_idempotent_and_partition_independent(spark):
    raw = spark.createDataFrame(_raw_rows(), RIDE_LOG_SCHEMA)
    once = dedup_rides(raw)
    twice = dedup_rides(once.withColumn("file_name", F.lit("x")))
    shuffled = dedup_rides(raw.repartition(7, "start_lat").sortWithinPartitions(F.rand(5)))
    def key(rows):
        return sorted(map(repr, rows))

    assert key(once.collect()) == key(twice.collect()) == key(shuffled.collect())
    assert once.count() == raw.select("ride_id").distinct().count()


def test_dedup_keeps_nulls_last_and_nan_above_numbers(spark):
    rows = [
        ("X", None, None, None, None, None, None, None, None, None, None, None, "m", "f"),
        ("X", None, None, None, None, None, None, None, float("nan"), None, None, None, "m", "f"),
        ("X", None, None, None, None, None, None, None, 1.0, None, None, None, "m", "f"),
    ]
    raw = spark.createDataFrame(rows, RIDE_LOG_SCHEMA)
    assert dedup_rides(raw).first()["start_lat"] == 1.0
    nan_first = dedup_rides(raw.filter(F.col("start_lat").isNull() | F.isnan("start_lat")))
    assert math.isnan(nan_first.first()["start_lat"])


def test_survivor_order_starts_with_times(spark):
    base = [None, "2024-01-05 08:00:00", None, "A", "1.10", "B", "2.10", 40.7, -73.9, 40.8, -73.8, "member", "f"]
    later_end = ["X", "aaa_bike", *base[1:]]
    later_end[3] = "2024-01-05 09:00:00"
    earlier_end = ["X", "zzz_bike", *base[1:]]
    earlier_end[3] = "2024-01-05 08:30:00"
    df = spark.createDataFrame([tuple(later_end), tuple(earlier_end)], "ride_id string, rideable_type string, started_at string, ended_at string, "
                               "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
                               "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, file_name string")
    df = df.withColumn("started_at", F.col("started_at").cast("timestamp")).withColumn("ended_at", F.col("ended_at").cast("timestamp"))
    assert dedup_rides(df).first()["rideable_type"] == "zzz_bike"


def test_column_operators(spark):
    from velostar.operators import columns as C

    df = spark.createDataFrame([("a", None, "5"), ("a", float("nan"), "x"), (None, 2.0, "7")], "k string, v double, n string")
    assert C.rename_columns(df, {"x": "k", "y": "k"}).columns == ["x", "y"]
    assert C.add_constants(df, {"c": 1}).first()["c"] == 1
    assert [r["n"] for r in C.cast_columns(df, {"n": "int"}).collect()] == [5, None, 7]
    filled = C.fill_missing(df, {"k": "Unknown", "v": 0.0}).collect()
    assert [(r["k"], r["v"]) for r in filled] == [("a", 0.0), ("a", 0.0), ("Unknown", 2.0)]
    assert C.require(df, ["k", "v"]).count() == 1
    assert C.distinct_rows(df, ["k"]).count() == 2
    assert [r["n"] for r in C.limit_rows(df, 2, ["n"]).collect()] == ["5", "7"]
    assert C.limit_rows(df, None, ["n"]).count() == 3
