"""Weather answer parsing, the offline provider and failing providers."""

import pandas as pd
from pyspark.sql import functions as F

from velostar import jobs
from velostar.functions.weather import parse_weather
from velostar.operators import weather


def test_answer_table(spark):
    rows = [
        (200, '{"main":{"temp":280.15},"rain":{"1h":1},"weather":[{"main":"Rain"},{"main":"Mist"}]}', (True, 7.0, 1.0, "Rain")),
        (200, '{"main":{"temp":263.15},"weather":[{"main":"Clear"}]}', (True, -10.0, 0.0, "Clear")),
        (200, '{"main":{"temp":273.15},"weather":[]}', (True, 0.0, 0.0, None)),
        (200, '{"main":{"temp":273.15},"rain":{"3h":2},"weather":[{"main":"Rain"}]}', (True, 0.0, 0.0, "Rain")),
        (200, "oops", (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{}}', (False, 0.0, 0.0, "Unknown")),
        (200, None, (False, 0.0, 0.0, "Unknown")),
        (200, "", (False, 0.0, 0.0, "Unknown")),
        (200, "{'main':{'temp':280.15}}", (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{"temp":280.15}} and more', (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{"temp":280.15}}}', (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{"temp":"NaN"}}', (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{"temp":NaN}}', (False, 0.0, 0.0, "Unknown")),
        (200, '[{"main":{"temp":280.15}}]', (False, 0.0, 0.0, "Unknown")),
        (200, '{"main":{"temp":273.15},"rain":"much","weather":[{"main":"Rain"}]}', (True, 0.0, 0.0, "Rain")),
        (500, '{"main":{"temp":280.15}}', (False, 0.0, 0.0, "Unknown")),
        (0, None, (False, 0.0, 0.0, "Unknown")),
    ]
    df = spark.createDataFrame([(s, b) for s, b, _ in rows], "status int, body string")
    got = df.select(parse_weather(F.col("status"), F.col("body")).alias("p")).select("p.*").collect()
    for r, (_, _, want) in zip(got, rows):
        assert (r["ok"], round(r["temperature_c"], 6), r["precipitation_mm"], r["weather_condition"]) == want


def test_offline_provider_rules():
    dt = pd.Series([1_700_000_000, 1_700_000_004, 1_700_000_001])
    status, body = weather.offline_provider(dt * 0.0, dt * 0.0, dt)
    assert status.tolist() == [500, 200, 200]
    assert '"Rain"' in body[1] and '"1h": 3' in body[1]
    assert '"Clear"' in body[2]


def test_failing_provider_takes_fallback(spark):
    def broken(lat, lng, dt):
        raise RuntimeError("provider down (made up for the test)")

    keys = spark.createDataFrame([(40.7, -73.9, 1_700_000_001)], "latitude double, longitude double, dt long")
    answers = weather.call_provider(keys, broken)
    parsed = weather.parse_answers(answers).first()
    assert (parsed["status"], parsed["temperature_c"], parsed["precipitation_mm"], parsed["weather_condition"]) == (0, 0.0, 0.0, "Unknown")


def test_one_failing_key_leaves_the_others_intact(spark):
    def picky(lat, lng, dt):
        if (dt == 1_700_000_007).any():
            raise RuntimeError("no answer for this key (made up for the test)")
        return weather.offline_provider(lat, lng, dt)

    keys = spark.range(1_700_000_001, 1_700_000_010, 1, 1).selectExpr("40.7D AS latitude", "-73.9D AS longitude", "id AS dt")
    got = {r["dt"]: r["status"] for r in weather.call_provider(keys, picky).collect()}
    assert got == {dt: 0 if dt == 1_700_000_007 else 200 for dt in range(1_700_000_001, 1_700_000_010)}


def test_latest_answer_wins(spark):
    rows = [
        (1, 40.7, -73.9, 100, 200, '{"main":{"temp":273.15},"weather":[{"main":"A"}]}', "2024-01-01 00:00:00"),
        (2, 40.7, -73.9, 100, 200, '{"main":{"temp":274.15},"weather":[{"main":"B"}]}', "2024-01-01 00:00:05"),
        (3, 40.7, -73.9, 100, 500, None, "2024-01-01 00:00:05"),
    ]
    df = spark.createDataFrame(rows, "lookup_id long, latitude double, longitude double, dt long, status int, body string, fetched_at string")
    df = df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    best = weather.latest_answers(df).first()
    assert best["weather_condition"] == "Unknown"
    best = weather.latest_answers(df.filter("lookup_id < 3")).first()
    assert best["weather_condition"] == "B"


def test_second_backfill_asks_only_failed_keys(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    runs = [{(r.latitude, r.longitude, r.dt): r for r in jobs.weather_backfill(spark, tables, f"{scratch}/answers").collect()} for _ in range(2)]
    assert {k for k, r in runs[1].items() if r.asked} == {k for k, r in runs[0].items() if r.asked and r.status != 200} != set()
    assert {k: tuple(r)[4:] for k, r in runs[0].items()} == {k: tuple(r)[4:] for k, r in runs[1].items()}
