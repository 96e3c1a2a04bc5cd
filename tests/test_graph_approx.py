"""Station networks and sketches against exact brute-force versions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velostar.operators import approx


def _edges(spark, pairs):
    return spark.createDataFrame([(a, b, float(w)) for (a, b), w in Counter(pairs).items()], "src string, dst string, w double")


def _pairs(seed=1, n=400):
    rnd = random.Random(seed)
    nodes = [f"S{i:02d}" for i in range(25)]
    pairs = [(rnd.choice(nodes[:12]), rnd.choice(nodes[:12])) for _ in range(n)]
    pairs += [("S20", "S21"), ("S21", "S22"), ("S23", "S23"), ("S12", "S13")]
    return pairs


def _pagerank_numpy(pairs, d=0.85):
    nodes = sorted({x for p in pairs for x in p})
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in Counter(pairs).items():
        w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        sink = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - d) / n + d * (contrib + sink / n)
    return dict(zip(nodes, r))

# Random fact rows made up for the test.
def _fact(spark, n=20_000, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One station takes a third of all starts, as a hot key.
        s = "HOT" if rnd.random() < 0.33 else f"S{int(rnd.paretovariate(1.2)) % 300:03d}"
        rows.append((f"T{i}", s, f"2024-01-{1 + i % 28:02d} 08:00:00", rnd.randint(-50, 5000), rnd.choice(["Subscriber", "Customer"])))
    df = spark.createDataFrame(rows, "trip_id string, start_station_id string, start_time_id string, trip_duration_seconds int, user_type string")
    return df.withColumn("start_time_id", F.col("start_time_id").cast("timestamp")).repartition(6)


def test_heavy_hitters_bounds(spark):
    fact = _fact(spark)
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("start_station_id").count().collect()}
    got = {r[0]: r[1] for r in approx.heavy_hitters(fact, "start_station_id").collect()}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.001 * n


def test_quantiles_rank_error(spark):
    fact = _fact(spark)
    got = approx.duration_quantiles(fact).collect()
    durations = {t: sorted(r[0] for r in fact.filter(F.col("user_type") == t).select("trip_duration_seconds").collect()) for t in ["Subscriber", "Customer"]}
    for r in got:
        values = durations[r["user_type"]]
        assert r["n"] == len(values)
        lo = np.searchsorted(values, r["duration_seconds"], side="left")
        hi = np.searchsorted(values, r["duration_seconds"], side="right")
        target = r["q"] * len(values)
        assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_active_stations_error(spark):
    fact = _fact(spark)
    exact = {r[0]: r[1] for r in fact.groupBy(F.to_date("start_time_id")).agg(F.count_distinct("start_station_id")).collect()}
    for r in approx.active_stations_per_day(fact).collect():
        assert abs(r["active_stations"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_sample_repeatable_across_partitioning(spark):
    fact = _fact(spark)
    fr = {"Subscriber": 0.01, "Customer": 0.05}
    a = {r[0] for r in approx.stratified_sample(fact, "user_type", fr, "trip_id", 42).select("trip_id").collect()}
    b = {r[0] for r in approx.stratified_sample(fact.repartition(3, "trip_id"), "user_type", fr, "trip_id", 42).select("trip_id").collect()}
    assert a == b
    counts = {r[0]: r[1] for r in fact.groupBy("user_type").count().collect()}
    for t, f in fr.items():
        got = approx.stratified_sample(fact, "user_type", fr, "trip_id", 42).filter(F.col("user_type") == t).count()
        sd = (counts[t] * f * (1 - f)) ** 0.5
        assert abs(got - counts[t] * f) <= 4 * sd
