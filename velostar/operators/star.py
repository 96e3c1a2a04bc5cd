"""Star-schema builders over cleaned trips: four dimensions and the fact.

The weather dimension lives in ``velostar.operators.weather``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.time import calendar_parts, is_weekend, iso_day_of_week, parse_date
from velostar.operators.columns import add_constants, distinct_rows, rename_columns, require
from velostar.operators.cleaning import CLEAN_TRIPS_SQL
from velostar.schemas import FACT_COLUMNS

# Placeholder attributes of the user and bike dimensions: the trip files
# carry no rider or bike data, so every row gets these fixed values.
USER_BIRTH_YEAR = 1990
USER_GENDER = "Unknown"
BIKE_TYPE = "classic"
BIKE_MANUFACTURER = "Unknown"
BIKE_PURCHASE_DATE = "2020-01-01"


def stations_dim(clean: DataFrame) -> DataFrame:
    """Distinct (id, name, latitude, longitude) of the start stations.

    An id seen with several names or positions gives several rows, and a
    station seen only as a destination is absent; the key audits report
    both.  The distinct is a two-phase aggregate, so a busy station is
    combined inside each task before the shuffle.
    """
    stations = rename_columns(
        clean,
        {"station_id": "start_station_id", "station_name": "start_station_name", "latitude": "start_lat", "longitude": "start_lng"},
    )
    return distinct_rows(stations, ["station_id", "station_name", "latitude", "longitude"])


def users_dim(clean: DataFrame) -> DataFrame:
    """One placeholder user per cleaned ride id.

    Cleaned trips already hold one row per ``ride_id``, so no distinct (and
    no shuffle) is needed.
    """
    users = rename_columns(clean, {"user_id": "ride_id"})
    return add_constants(users, {"birth_year": USER_BIRTH_YEAR, "gender": USER_GENDER})


def bikes_dim(clean: DataFrame) -> DataFrame:
    """One placeholder bike per cleaned ride id; ``rideable_type`` is not used."""
    bikes = rename_columns(clean, {"bike_id": "ride_id"})
    return add_constants(
        bikes,
        {"bike_type": BIKE_TYPE, "manufacturer": BIKE_MANUFACTURER, "purchase_date": parse_date(BIKE_PURCHASE_DATE)},
    )


def time_attributes(ts: F.Column) -> dict[str, F.Column]:
    """The time dimension's attributes of an instant."""
    return {
        **calendar_parts(ts),
        "day_of_week": iso_day_of_week(ts),
        "is_weekend": is_weekend(ts),
    }


def time_dim(clean: DataFrame) -> DataFrame:
    """One row per distinct start instant (full precision), NULL included once."""
    t = distinct_rows(rename_columns(clean, {"time_id": "started_at"}), ["time_id"])
    attrs = time_attributes(F.col("time_id"))
    return t.select("time_id", *[v.alias(k) for k, v in attrs.items()])


def trips_fact(clean: DataFrame) -> DataFrame:
    """The ten fact columns of every cleaned trip that has a ride id.

    ``trip_id``, ``user_id`` and ``bike_id`` all carry the ride id; negative
    and NULL durations are kept for the audits to report.
    """
    return require(clean, ["ride_id"]).select(*fact_columns())


def fact_columns() -> list[F.Column]:
    """Fact columns computed from cleaned trip columns, in declared order."""
    return [
        F.col("ride_id").alias("trip_id"),
        F.col("start_station_id"),
        F.col("end_station_id"),
        F.col("started_at").alias("start_time_id"),
        F.col("ended_at").alias("end_time_id"),
        F.col("ride_id").alias("user_id"),
        F.col("ride_id").alias("bike_id"),
        F.col("trip_duration_seconds"),
        F.col("trip_distance_km"),
        F.col("user_type"),
    ]


def trips_fact_sql(clean_sql: str) -> str:
    """DuckDB SQL of the fact columns of the cleaned trips of ``clean_sql``."""
    return f"""
SELECT ride_id AS trip_id, start_station_id, end_station_id,
  started_at AS start_time_id, ended_at AS end_time_id,
  ride_id AS user_id, ride_id AS bike_id,
  trip_duration_seconds, trip_distance_km, user_type
FROM ({clean_sql}) c
WHERE ride_id IS NOT NULL
"""


# Reference SQL (DuckDB) of the trip fact over ``ride_log``.
TRIPS_FACT_SQL = trips_fact_sql(CLEAN_TRIPS_SQL)

# Reference SQL (DuckDB) of the station dimension.
STATIONS_DIM_SQL = f"""
SELECT DISTINCT start_station_id AS station_id, start_station_name AS station_name,
  start_lat AS latitude, start_lng AS longitude
FROM ({CLEAN_TRIPS_SQL}) c
"""

# Reference SQL (DuckDB) of the user dimension.
USERS_DIM_SQL = f"""
SELECT ride_id AS user_id, CAST(1990 AS INTEGER) AS birth_year, 'Unknown' AS gender
FROM ({CLEAN_TRIPS_SQL}) c
"""

# Reference SQL (DuckDB) of the bike dimension.
BIKES_DIM_SQL = f"""
SELECT ride_id AS bike_id, 'classic' AS bike_type, 'Unknown' AS manufacturer,
  DATE '2020-01-01' AS purchase_date
FROM ({CLEAN_TRIPS_SQL}) c
"""

# Reference SQL (DuckDB) of the time dimension.
TIME_DIM_SQL = f"""
SELECT time_id,
  CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month,
  CAST(day(u) AS INTEGER) AS day, CAST(hour(u) AS INTEGER) AS hour,
  CAST(isodow(u) AS INTEGER) AS day_of_week,
  coalesce(isodow(u) IN (6, 7), false) AS is_weekend
FROM (SELECT DISTINCT started_at AS time_id, started_at AT TIME ZONE 'UTC' AS u FROM ({CLEAN_TRIPS_SQL}) c) t
"""
