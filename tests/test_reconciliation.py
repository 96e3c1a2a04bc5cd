"""Outcomes of comparing the warehouse with its source.  All trips are made up for the test."""

from pyspark.sql import functions as F

from velostar.plans.reconciliation import reconcile, trip_outcomes, trips_to_repair
from velostar.schemas import STAR_TABLES

KINDS = dict(STAR_TABLES["trips_fact"])


def _facts(spark, rows):
    df = spark.createDataFrame(rows, "trip_id string, start_time_id string, trip_distance_km double, user_type string")
    return df.select(*[F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in KINDS.items()])


def test_each_trip_has_one_outcome(spark, scratch):
    source = [("same", "2024-01-31 23:59:59", 1.0, "Customer"), ("differs", None, 1.0, "Customer"), ("once", "2024-02-01", None, "Customer"), ("new", "2024-02-01", 2.0, None)]
    loaded = [
        *[("same", "2024-01-31 23:59:59", 1.0 + d, "Customer") for d in (0.0, 0.0, 0.0000005)],
        ("differs", "2024-03-01", 1.0, "Customer"), ("once", "2024-02-01", None, "Customer"), ("once", "2024-02-01", 0.1, "Customer"),
        ("gone", None, 1.0, "Customer"), ("gone", "2023-12-31", 1.0, "Customer"), ("gone", "2024-05-01", 1.0, "Customer"),
    ]
    outcomes = trip_outcomes(_facts(spark, source), _facts(spark, loaded))
    found = {r.trip_id: (r.month, r.outcome, r.warehouse_rows) for r in outcomes.collect()}
    assert found == {
        "same": ("202401", "same", 3), "differs": (None, "different", 1), "once": ("202402", "different", 2),
        "new": ("202402", "missing", 0), "gone": ("202312", "extra", 3),
    }
    assert {r.trip_id for r in trips_to_repair(outcomes).collect()} == {"differs", "once", "new", "gone"}
    summary = reconcile(_facts(spark, source), _facts(spark, loaded), scratch).collect()
    assert sum(r.warehouse_rows for r in summary) == len(loaded)
    assert sum(r.trips for r in summary if r.outcome != "extra") == len(source)
