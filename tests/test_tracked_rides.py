"""Riders, bikes and positions from tracked rides.  All rides are made up for the tests."""

import itertools
import random

from pyspark.sql import functions as F

from velostar.plans.tracked_star import build_tracked_star
from velostar.plans.star_transform import read_star
from velostar.schemas import TRIP_SCHEMA
from velostar.streaming.bike_positions import bike_positions, last_positions, run_bike_positions

RIDE = "ride_id string, rideable_type string, started_at string, ended_at string, end_station_id string, bike_id long, rider_id long, birth_year int, gender string"


def _rides(spark, rows):
    df = spark.createDataFrame(rows, RIDE)
    own = [F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA]
    return df.select(*own, "bike_id", "rider_id", "birth_year", "gender")


def test_dimensions_hold_the_last_known_values(spark, scratch):
    day = "2024-01-0{} 08:00:00".format
    rows = [
        ("r2", "classic_bike", day(2), None, "B", 7, 1, 1980, "f"),
        # Later rides that don't tell the year, the gender or the bike's type.
        ("r3", None, day(3), None, "C", 7, 1, None, "m"),
        ("r4", None, day(4), None, "C", 7, 1, None, None),
        # A ride without a start counts as the first one.
        ("r9", "electric_bike", None, None, "D", 7, 1, 1999, "x"),
        # A copy that lost its bike, and a rider and a bike about whom nothing is known.
        ("r5", None, day(5), None, "D", None, 2, None, None),
        ("r5", None, day(5), None, "D", 8, 2, None, None),
        ("r6", "electric_bike", day(6), None, "D", None, None, 1970, "f"),
    ]
    fact = build_tracked_star(_rides(spark, rows + rows[:2]), scratch)
    found = {r.trip_id: (r.user_id, r.bike_id, r.birth_year, r.gender, r.bike_type) for r in fact.collect()}
    known = ("1", "7", 1980, "m", "classic_bike")
    assert found == {"r2": known, "r3": known, "r4": known, "r9": known, "r5": ("2", "8", 1990, "Unknown", "classic"), "r6": (None, None, None, None, None)}
    dims = read_star(spark, scratch, ["users_dim", "bikes_dim"])
    assert (dims["users_dim"].count(), dims["bikes_dim"].count()) == (2, 2)


def test_positions_do_not_depend_on_order_batches_or_restarts(spark, scratch):
    rng = random.Random(5)
    rows = [
        (f"r{rng.randrange(40)}", None, None, rng.choice([None, *(f"2024-01-01 0{h}:00:00" for h in range(8))]), rng.choice([None, "6450.1", "6450.10", "é", "QX1"]), rng.choice([None, 1, 2, 3]), None, None, None)
        for _ in range(150)
    ]
    ended = sorted((r for r in rows if r[3] and r[5]), key=lambda r: r[5])
    expected = {}
    for bike, rides in itertools.groupby(ended, key=lambda r: r[5]):
        rides = list(rides)
        top = max((r[3], r[0]) for r in rides)
        stations = [r[4] for r in rides if (r[3], r[0]) == top]
        expected[bike] = (min((s for s in stations if s is not None), default=None), top[1])
    for n in (1, 3):
        rng.shuffle(rows)
        folder, root = f"{scratch}/in{n}", f"{scratch}/out{n}"
        for i in range(n):
            _rides(spark, rows[i::n]).write.mode("append").parquet(folder)
            run_bike_positions(spark, folder, root)
            run_bike_positions(spark, folder, root)
        assert {r.bike_id: (r.station_id, r.ride_id) for r in bike_positions(spark, root).collect()} == expected
    assert {r.bike_id: (r.station_id, r.ride_id) for r in last_positions(_rides(spark, rows + rows)).collect()} == expected
