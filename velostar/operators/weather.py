"""Weather: parsing recorded answers, the weather dimension, and lookups.

Lookups go to a provider once per distinct (latitude, longitude, epoch
second) key.  Keys are deduplicated first, calls run on executors in parallel
(bounded by the number of partitions), and the raw answers are stored before
they are parsed, so a retried task never changes what was recorded.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.functions.weather import parse_weather
from velostar.operators.cleaning import CLEAN_TRIPS_SQL
from velostar.operators.columns import distinct_rows, limit_rows, require
from velostar.operators.dedup import first_by_order
from velostar.session import run_folder

PARSED_COLUMNS = ["temperature_c", "precipitation_mm", "weather_condition"]


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each recorded answer as ``ok, temperature_c, precipitation_mm, weather_condition``."""
    p = parse_weather(F.col("status"), F.col("body"))
    return responses.select(
        "lookup_id",
        "latitude",
        "longitude",
        "dt",
        p["ok"].alias("ok"),
        *[p[c].alias(c) for c in PARSED_COLUMNS],
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """One parsed answer per (latitude, longitude, dt).

    Among several calls for one key the latest ``fetched_at`` wins, then the
    larger ``lookup_id``.  The choice is a partial aggregate, so a key asked
    many times is combined before the shuffle.
    """
    p = parse_weather(F.col("status"), F.col("body"))
    ranked = responses.select(
        "latitude",
        "longitude",
        "dt",
        (-F.unix_micros("fetched_at")).alias("_f"),
        (-F.col("lookup_id")).alias("_l"),
        *[p[c].alias(c) for c in PARSED_COLUMNS],
    )
    best = first_by_order(ranked, ["latitude", "longitude", "dt"], ["_f", "_l"], carry=PARSED_COLUMNS)
    return best.drop("_f", "_l")


def start_keys(clean: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct (started_at, start_lat, start_lng) of trips with a start time.

    ``limit`` keeps only the first keys by time and position (no cap by
    default).
    """
    keys = distinct_rows(require(clean, ["started_at"]), ["started_at", "start_lat", "start_lng"])
    return limit_rows(keys, limit, ["started_at", "start_lat", "start_lng"])


def weather_dim(clean: DataFrame, responses: DataFrame, limit: int | None = None) -> DataFrame:
    """Weather at each distinct trip start instant and position.

    A key takes the recorded answer with equal position and ``dt`` equal to
    the start cut to whole epoch seconds; keys without an answer give no row.
    Two positions at one instant give two rows with one ``time_id``.
    ``limit`` caps the keys (first by time and position); off by default.
    """
    keys = start_keys(clean, limit).select(
        F.col("started_at").alias("time_id"),
        F.col("start_lat").alias("latitude"),
        F.col("start_lng").alias("longitude"),
        F.unix_seconds("started_at").alias("dt"),
    )
    answers = latest_answers(responses)
    joined = keys.join(answers, ["latitude", "longitude", "dt"], "inner")
    return joined.select("time_id", *PARSED_COLUMNS, "latitude", "longitude")


# A provider maps key columns (latitude, longitude, dt as pandas Series) to
# (status, body) Series.  It runs inside executor tasks.
Provider = Callable[[pd.Series, pd.Series, pd.Series], tuple[pd.Series, pd.Series]]


def offline_provider(lat: pd.Series, lng: pd.Series, dt: pd.Series) -> tuple[pd.Series, pd.Series]:
    """A stand-in provider that needs no network: the answer depends on ``dt`` only.

    Status 500 when ``dt % 10 == 0``; otherwise 200 with a temperature of
    ``263.15 + dt % 30`` kelvin, and rain of ``dt % 7`` mm with condition
    ``Rain`` when ``dt % 4 == 0``, else condition ``Clear``.
    """
    status = pd.Series(200, index=dt.index, dtype="int32").where(dt % 10 != 0, 500)
    bodies = []
    for x, s in zip(dt.tolist(), status.tolist()):
        if s != 200:
            bodies.append(json.dumps({"cod": 500, "message": "internal error"}))
            continue
        doc: dict = {"main": {"temp": 263.15 + x % 30}}
        if x % 4 == 0:
            doc["rain"] = {"1h": x % 7}
            doc["weather"] = [{"main": "Rain"}]
        else:
            doc["weather"] = [{"main": "Clear"}]
        bodies.append(json.dumps(doc))
    return status, pd.Series(bodies, index=dt.index, dtype=object)


ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("dt", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


STORED_SCHEMA = T.StructType([*ANSWER_SCHEMA.fields, T.StructField("fetched_at", T.TimestampType())])


# Calls for a single key before its answer is stored as failed.
ATTEMPTS = 3


def _ask(provider: Provider, keys: pd.DataFrame, attempts: int = ATTEMPTS) -> tuple[pd.Series, pd.Series]:
    """Answers for all keys; a failing call is halved until only the failing keys are left."""
    try:
        return provider(keys["latitude"], keys["longitude"], keys["dt"])
    except Exception:
        if len(keys) > 1:
            half = len(keys) // 2
            parts = [_ask(provider, keys.iloc[:half]), _ask(provider, keys.iloc[half:])]
            return pd.concat([p[0] for p in parts]), pd.concat([p[1] for p in parts])
        if attempts > 1:
            return _ask(provider, keys, attempts - 1)
        return pd.Series(0, index=keys.index, dtype="int32"), pd.Series([None], index=keys.index, dtype=object)


def _caller(provider: Provider) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            status, body = _ask(provider, b)
            yield pd.DataFrame(
                {
                    "latitude": b["latitude"],
                    "longitude": b["longitude"],
                    "dt": b["dt"],
                    "status": status.astype("int32"),
                    "body": body,
                }
            )

    return call


def lookup_keys(clean: DataFrame, limit: int | None = None) -> DataFrame:
    """Distinct (start_lat, start_lng, epoch second) of trips with a start time.

    ``limit`` keeps only the first keys by time and position (no cap by
    default).
    """
    keys = require(clean, ["started_at"]).select(
        F.col("start_lat").alias("latitude"),
        F.col("start_lng").alias("longitude"),
        F.unix_seconds("started_at").alias("dt"),
    )
    return limit_rows(distinct_rows(keys, ["latitude", "longitude", "dt"]), limit, ["dt", "latitude", "longitude"])


def call_provider(keys: DataFrame, provider: Provider = offline_provider, partitions: int | None = None) -> DataFrame:
    """Raw ``(latitude, longitude, dt, status, body)`` answers, one call per key row.

    A key whose calls keep failing gets status 0 and no body; the other keys
    of its batch keep their answers.
    ``keys`` must already be distinct.  ``partitions`` bounds how many calls
    run at once across the cluster; by default the keys keep the
    partitioning of the distinct that produced them.
    """
    if partitions is not None:
        keys = keys.repartition(partitions)
    return keys.mapInPandas(_caller(provider), ANSWER_SCHEMA)


def parse_answers(answers: DataFrame) -> DataFrame:
    """Stored raw answers parsed into the weather columns (status kept)."""
    p = parse_weather(F.col("status"), F.col("body"))
    return answers.select("latitude", "longitude", "dt", "status", *[p[c].alias(c) for c in PARSED_COLUMNS])


def new_answers(spark: SparkSession, store: str) -> DataFrame:
    """The answers that earlier backfills added to ``store``, in the form of recorded ones."""
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(store)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STORED_SCHEMA)


def backfill_weather(clean: DataFrame, responses: DataFrame, store: str, provider: Provider = offline_provider) -> DataFrame:
    """The weather of every trip start, asking the provider only where no usable answer is stored.

    Usable answers are those of ``responses`` and of earlier runs that tell
    the weather; the latest counts.  Every other key is asked once and its
    answer added to the folder ``store``, where later runs find it, also
    after a run that stopped.  Returns one row per key: ``latitude,
    longitude, dt``, whether this run ``asked`` it, the ``status`` and the
    parsed weather.
    """
    spark = clean.sparkSession
    keys = ["latitude", "longitude", "dt"]
    columns = ["lookup_id", *keys, "status", "body", "fetched_at"]
    stored = responses.select(*columns).unionByName(new_answers(spark, store), allowMissingColumns=True).select(*columns)
    usable = latest_answers(stored.filter(parse_weather(F.col("status"), F.col("body"))["ok"]))
    # The keys are found once and split into answered and open ones by one join.
    matched = lookup_keys(clean).join(usable.withColumn("known", F.lit(True)), keys, "left")
    folder = f"{run_folder(spark, 'weather-backfill')}/keys"
    matched.write.parquet(folder)
    matched = spark.read.parquet(folder)
    run = f"{store}/run={uuid.uuid4().hex}"
    call_provider(matched.filter("known is null").select(*keys), provider).withColumn("fetched_at", F.current_timestamp()).write.parquet(run)
    asked = parse_answers(spark.read.parquet(run)).withColumn("asked", F.lit(True))
    known = matched.filter("known").select(*keys, F.lit(False).alias("asked"), F.lit(200).alias("status"), *PARSED_COLUMNS)
    return known.unionByName(asked)


# Reference SQL (DuckDB) of the answer parse; the rules mirror parse_weather.
_PARSE_SQL_BODY = """
  CASE WHEN ok THEN t - 273.15 ELSE 0.0 END AS temperature_c,
  CASE WHEN ok THEN coalesce(r, 0.0) ELSE 0.0 END AS precipitation_mm,
  CASE WHEN ok THEN c ELSE 'Unknown' END AS weather_condition
"""

# Reference SQL (DuckDB) of the answers with ``ok``, temperature ``t`` in kelvin, rain ``r`` and condition ``c``.
PARSED_ANSWERS_SQL = """
  SELECT *, coalesce(status = 200 AND t IS NOT NULL, false) AS ok FROM (
    SELECT *,
      CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.main.temp') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           THEN CAST(json_extract(j, '$.main.temp') AS DOUBLE) END AS t,
      CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.rain."1h"') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           THEN CAST(json_extract(j, '$.rain."1h"') AS DOUBLE) END AS r,
      CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.weather[0].main') = 'VARCHAR'
           THEN json_extract_string(j, '$.weather[0].main') END AS c
    FROM (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM weather_responses) w
  ) x
"""

# Reference SQL (DuckDB) of the parsed weather answers.
WEATHER_RESPONSE_PARSE_SQL = f"""
SELECT lookup_id, latitude, longitude, dt, ok, {_PARSE_SQL_BODY}
FROM ({PARSED_ANSWERS_SQL}) p
"""

# Reference SQL (DuckDB) of the recorded answers reduced to one per key.
LATEST_ANSWERS_SQL = f"""
SELECT latitude, longitude, dt, temperature_c, precipitation_mm, weather_condition FROM (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, dt ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM ({WEATHER_RESPONSE_PARSE_SQL.replace("SELECT lookup_id, latitude, longitude, dt, ok,", "SELECT lookup_id, latitude, longitude, dt, ok, fetched_at,")}) p
) WHERE rn = 1
"""

# Reference SQL (DuckDB) of the weather dimension.
WEATHER_DIM_SQL = f"""
WITH k AS (
  SELECT DISTINCT started_at, start_lat, start_lng FROM ({CLEAN_TRIPS_SQL}) c WHERE started_at IS NOT NULL
), a AS ({LATEST_ANSWERS_SQL})
SELECT k.started_at AS time_id, a.temperature_c, a.precipitation_mm, a.weather_condition,
  k.start_lat AS latitude, k.start_lng AS longitude
FROM k JOIN a ON a.latitude = k.start_lat AND a.longitude = k.start_lng
  AND a.dt = epoch_us(k.started_at) // 1000000
"""

# Reference SQL (DuckDB) of lookups against the offline provider.
WEATHER_LOOKUP_SQL = f"""
WITH k AS (
  SELECT DISTINCT start_lat AS latitude, start_lng AS longitude, epoch_us(started_at) // 1000000 AS dt
  FROM ({CLEAN_TRIPS_SQL}) c WHERE started_at IS NOT NULL
)
SELECT latitude, longitude, dt,
  CAST(CASE WHEN dt % 10 = 0 THEN 500 ELSE 200 END AS INTEGER) AS status,
  CAST(CASE WHEN dt % 10 = 0 THEN 0.0 ELSE (263.15 + dt % 30) - 273.15 END AS DOUBLE) AS temperature_c,
  CASE WHEN dt % 10 = 0 THEN 0.0 WHEN dt % 4 = 0 THEN CAST(dt % 7 AS DOUBLE) ELSE 0.0 END AS precipitation_mm,
  CASE WHEN dt % 10 = 0 THEN 'Unknown' WHEN dt % 4 = 0 THEN 'Rain' ELSE 'Clear' END AS weather_condition
FROM k
"""

# Reference SQL (DuckDB) of the weather of all trip starts, completed by the offline provider.
WEATHER_BACKFILL_SQL = f"""
WITH k AS ({WEATHER_LOOKUP_SQL}), a AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, dt ORDER BY fetched_at DESC, lookup_id DESC) AS rn
    FROM ({WEATHER_RESPONSE_PARSE_SQL.replace("dt, ok,", "dt, ok, fetched_at,")}) p WHERE ok
  ) WHERE rn = 1
)
SELECT k.latitude, k.longitude, k.dt, a.dt IS NULL AS asked, CASE WHEN a.dt IS NULL THEN k.status ELSE 200 END AS status,
  CASE WHEN a.dt IS NULL THEN k.temperature_c ELSE a.temperature_c END AS temperature_c,
  CASE WHEN a.dt IS NULL THEN k.precipitation_mm ELSE a.precipitation_mm END AS precipitation_mm,
  CASE WHEN a.dt IS NULL THEN k.weather_condition ELSE a.weather_condition END AS weather_condition
FROM k LEFT JOIN a ON a.latitude = k.latitude AND a.longitude = k.longitude AND a.dt = k.dt
"""
