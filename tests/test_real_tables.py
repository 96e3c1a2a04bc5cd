"""Sketches, networks and models on the recorded tables, against exact answers."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.test_graph_approx import _pagerank_numpy
from velostar import jobs
from velostar.operators.models import hourly_departures, station_demand_forecast
from velostar.operators.quality import SchemaMismatch, raw_schema_validation
from velostar.operators.dedup import dedup_rides
from velostar.operators.models import DEFAULT_CUTOFF, _cut, duration_training_set


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_heavy_hitters_on_fact(spark, sf):
    fact = jobs.trips_fact(spark, sf)
    n = fact.count()
    exact = {r[0]: r[1] for r in fact.groupBy("start_station_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_stations(spark, sf).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert not {s for s, c in exact.items() if c < 0.009 * n} & set(got)
    for s, est in got.items():
        assert abs(exact[s] - est) <= 0.001 * n


def test_quantiles_on_fact(spark, sf):
    fact = jobs.trips_fact(spark, sf).filter(F.col("trip_duration_seconds").isNotNull())
    values = {}
    for r in fact.select("user_type", "trip_duration_seconds").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_duration_quantiles(spark, sf).collect():
        v = sorted(values[r["user_type"]])
        assert r["n"] == len(v)
        lo = np.searchsorted(v, r["duration_seconds"], side="left")
        hi = np.searchsorted(v, r["duration_seconds"], side="right")
        assert lo - 0.01 * len(v) <= r["q"] * len(v) <= hi + 0.01 * len(v)


def test_active_stations_on_fact(spark, sf):
    fact = jobs.trips_fact(spark, sf).filter(F.col("start_time_id").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in fact.groupBy(F.to_date("start_time_id")).agg(F.count_distinct("start_station_id"), F.count(F.lit(1))).collect()}
    got = jobs.approx_active_stations_per_day(spark, sf).collect()
    assert len(got) == len(exact)
    within = 0
    for r in got:
        d, trips = exact[r["day"]]
        assert r["trips"] == trips
        assert abs(r["active_stations"] - d) <= 0.15 * d
        within += abs(r["active_stations"] - d) <= 0.05 * d
    assert within >= 0.95 * len(got)


def test_sample_fractions_on_fact(spark, sf):
    fact = jobs.trips_fact(spark, sf)
    sample = jobs.trip_sample_by_user_type(spark, sf)
    assert sample.select("trip_id").distinct().count() == sample.count()
    counts = {r[0]: r[1] for r in fact.groupBy("user_type").count().collect()}
    got = {r[0]: r[1] for r in sample.groupBy("user_type").count().collect()}
    for t, f in jobs.SAMPLE_FRACTIONS.items():
        sd = (counts[t] * f * (1 - f)) ** 0.5
        assert abs(got.get(t, 0) - counts[t] * f) <= 4 * sd


def test_pagerank_on_fact(spark, data_root):
    tables = f"{data_root}/sf0.001"
    fact = jobs.trips_fact(spark, tables).filter((F.col("start_station_id") != "Unknown") & (F.col("end_station_id") != "Unknown"))
    pairs = [(r[0], r[1]) for r in fact.select("start_station_id", "end_station_id").collect()]
    want = _pagerank_numpy(pairs)
    got = {r[0]: r[1] for r in jobs.station_flow_pagerank(spark, tables).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-4


def test_components_on_fact(spark, data_root):
    tables = f"{data_root}/sf0.001"
    fact = jobs.trips_fact(spark, tables).filter((F.col("start_station_id") != "Unknown") & (F.col("end_station_id") != "Unknown"))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in fact.select("start_station_id", "end_station_id").collect():
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = Counter(find(x) for x in list(parent))
    got = {r[0]: (r[1], r[2]) for r in jobs.station_connected_components(spark, tables).collect()}
    assert got == {x: (find(x), members[find(x)]) for x in parent}


def test_duration_model_beats_median(spark, sf):
    pred = jobs.trip_duration_model(spark, sf)
    clean = jobs.clean_trips(spark, sf)
    data = duration_training_set(clean)
    median = data.filter(F.col("started_at") < _cut(DEFAULT_CUTOFF)).approxQuantile("label", [0.5], 0.0)[0]
    scored = data.filter(F.col("started_at") >= _cut(DEFAULT_CUTOFF))
    assert pred.count() == scored.count()
    j = pred.join(scored.select("ride_id", "label"), "ride_id")
    r = j.agg(F.avg(F.abs(F.col("predicted_seconds") - F.col("label"))).alias("mae"), F.avg(F.abs(F.lit(median) - F.col("label"))).alias("base")).first()
    assert r["mae"] <= 0.8 * r["base"]


def test_rider_classifier_auc(spark, sf):
    scored = jobs.rider_type_classifier(spark, sf)
    rides = dedup_rides(spark.read.parquet(f"{sf}/ride_log.parquet"))
    j = scored.join(rides.select("ride_id", (F.col("member_casual") == "casual").cast("double").alias("label")), "ride_id")
    assert scored.agg(F.min("p_casual"), F.max("p_casual")).first()[0] >= 0.0
    assert BinaryClassificationEvaluator(rawPredictionCol="p_casual", labelCol="label").evaluate(j) >= 0.65


def test_zone_clusters_cover_stations(spark, sf):
    zones = jobs.station_zone_clusters(spark, sf)
    rows = zones.collect()
    assert len(rows) == len({r["station_id"] for r in rows})
    assert all(0 <= r["zone"] < 12 for r in rows)
    assert all(r["same_zone_share"] is None or 0.0 <= r["same_zone_share"] <= 1.0 for r in rows)
    stations = jobs.clean_trips(spark, sf).filter((F.col("start_station_id") != "Unknown") & ((F.col("start_lat") != 0) | (F.col("start_lng") != 0)))
    assert zones.count() == stations.select("start_station_id").distinct().count()


def test_demand_forecast_shape(spark, sf):
    fc = jobs.station_demand_forecast(spark, sf)
    fact = jobs.trips_fact(spark, sf).filter(F.col("start_time_id").isNotNull() & (F.col("start_station_id") != "Unknown"))
    stations = fact.select("start_station_id").distinct().count()
    assert fc.count() == 24 * stations
    assert fc.filter(F.col("forecast_departures") < 0).count() == 0
    last = fact.agg(F.max(F.date_trunc("hour", "start_time_id"))).first()[0]
    assert fc.agg(F.min("hour")).first()[0] > last


def test_idle_stations_and_failed_answers_in_the_forecast(spark):
    # Trips made up for the test: A rides every day, B only in the first week.
    fact = spark.range(60 * 24).selectExpr("'A' AS start_station_id", "timestamp_seconds(1704067200 + id * 3600) AS start_time_id")
    fact = fact.unionByName(fact.filter("start_time_id < '2024-01-08'").withColumn("start_station_id", F.lit("B")))
    weather = fact.filter("start_station_id = 'A'").select(F.col("start_time_id").alias("time_id"), F.lit("Unknown").alias("weather_condition"))
    got = station_demand_forecast(fact, weather)
    sums = {r[0]: r[1] for r in got.groupBy("station_id").agg(F.sum("forecast_departures")).collect()}
    assert sums["B"] == 0 and 22 < sums["A"] < 27


def test_ride_dated_ahead_leaves_the_forecast_alone(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ride_log.parquet")
    # A made-up ride whose clock is a year ahead.
    ahead = raw.filter("started_at is not null and start_station_id is not null").orderBy(F.desc("file_name"), "ride_id").limit(1)
    ahead = ahead.withColumn("ride_id", F.lit("AHEAD")).withColumn("started_at", F.expr("started_at + interval 1 year"))
    raw.write.parquet(f"{scratch}/a/ride_log.parquet")
    raw.unionByName(ahead).write.parquet(f"{scratch}/b/ride_log.parquet")
    for side in "ab":
        spark.read.parquet(f"{data_root}/sf0.001/weather_responses.parquet").write.parquet(f"{scratch}/{side}/weather_responses.parquet")
    plain, with_ahead = ({tuple(r) for r in jobs.station_demand_forecast(spark, f"{scratch}/{side}").collect()} for side in "ab")
    assert plain == with_ahead and sum(r[2] for r in plain) > 0


def test_forecast_beats_the_same_hour_of_the_last_week(spark, data_root):
    fact = jobs.trips_fact(spark, f"{data_root}/sf0.1").filter("start_time_id < timestamp'2024-06-29'").checkpoint()
    history = fact.filter("start_time_id < timestamp'2024-06-22'")
    week = station_demand_forecast(history, horizon_hours=168)
    known = hourly_departures(fact).withColumnRenamed("start_station_id", "station_id")
    last = known.select("station_id", F.expr("hour + interval 7 days").alias("hour"), F.col("departures").alias("before"))
    both = week.join(known, ["station_id", "hour"], "left").join(last, ["station_id", "hour"], "left").fillna(0)
    error = both.agg(F.sum(F.expr("pow(forecast_departures - departures, 2)")).alias("ours"), F.sum(F.expr("pow(before - departures, 2)")).alias("naive")).first()
    assert error.ours < error.naive


def test_raw_table_with_another_schema_is_rejected(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ride_log.parquet")
    changed = [
        raw.withColumnRenamed("ride_id", "trip_id"),
        raw.select("rideable_type", "ride_id", *raw.columns[2:]),
        raw.withColumn("start_lat", F.col("start_lat").cast("string")),
        raw.drop("file_name"),
    ]
    for df in changed:
        with pytest.raises(SchemaMismatch):
            raw_schema_validation(df)
