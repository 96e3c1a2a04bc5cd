"""Cleaning of raw trips: dedup, duration, calendar parts, recode, fill, distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.functions.geo import haversine_km
from velostar.functions.time import calendar_parts, duration_seconds
from velostar.functions.trips import fill_coordinate, recode_user_type
from velostar.operators.dedup import RIDE_DEDUP_SQL, dedup_rides

STATION_COLUMNS = ["start_station_name", "start_station_id", "end_station_name", "end_station_id"]
COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]
# Value given to a missing station name or id.
UNKNOWN = "Unknown"

CLEAN_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "user_type",
    "trip_duration_seconds",
    "start_year",
    "start_month",
    "start_day",
    "start_hour",
    "end_year",
    "end_month",
    "end_day",
    "end_hour",
    "trip_distance_km",
]


def enrich_trips(
    deduped: DataFrame, station_default: str = UNKNOWN, coordinate_default: float = 0.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Row-wise enrichment of deduplicated raw trips (no shuffle).

    Adds the recoded ``user_type``, the duration, start and end calendar
    parts, fills stations and coordinates, and measures the great-circle
    distance between the filled positions.  Missing coordinates become
    ``coordinate_default`` before the distance is taken, so a ride with no
    end point measures to (0, 0) unless another default is given.  ``keep``
    names further columns that stay as they are.
    """
    filled = {c: F.coalesce(F.col(c), F.lit(station_default)) for c in STATION_COLUMNS}
    coords = {c: fill_coordinate(F.col(c), coordinate_default) for c in COORDINATE_COLUMNS}
    # Every step is an expression of the deduplicated row, so the whole
    # enrichment is one projection.
    cols = {
        "ride_id": F.col("ride_id"),
        "rideable_type": F.col("rideable_type"),
        "started_at": F.col("started_at"),
        "ended_at": F.col("ended_at"),
        **filled,
        **coords,
        "user_type": recode_user_type(F.col("member_casual")),
        "trip_duration_seconds": duration_seconds(F.col("started_at"), F.col("ended_at")),
        **calendar_parts(F.col("started_at"), "start_"),
        **calendar_parts(F.col("ended_at"), "end_"),
        "trip_distance_km": haversine_km(coords["start_lat"], coords["start_lng"], coords["end_lat"], coords["end_lng"]),
    }
    return deduped.select(*[cols[c].alias(c) for c in CLEAN_COLUMNS], *keep)


def clean_trips(raw: DataFrame) -> DataFrame:
    """One cleaned row per distinct ``ride_id`` of the raw trips (23 columns).

    Dedup runs first, on raw values, so the survivor does not depend on the
    later fills; everything after it is row-wise and fuses into the same
    code-generated stage.  The only shuffle is the dedup's.
    """
    return enrich_trips(dedup_rides(raw))


def _fill_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"


def _parts_sql(ts: str, prefix: str) -> str:
    u = f"({ts} AT TIME ZONE 'UTC')"
    return ", ".join(
        f"CAST({fn}({u}) AS INTEGER) AS {prefix}{name}"
        for fn, name in [("year", "year"), ("month", "month"), ("day", "day"), ("hour", "hour")]
    )


def clean_trips_sql(deduped_sql: str) -> str:
    """DuckDB SQL that enriches the one-row-per-ride result of ``deduped_sql``."""
    return f"""
WITH d AS ({deduped_sql}),
f AS (
  SELECT *,
    {_fill_sql('start_lat')} AS f_start_lat, {_fill_sql('start_lng')} AS f_start_lng,
    {_fill_sql('end_lat')} AS f_end_lat, {_fill_sql('end_lng')} AS f_end_lng
  FROM d
),
h AS (
  SELECT *,
    pow(sin(radians(f_end_lat - f_start_lat) / 2), 2)
      + cos(radians(f_start_lat)) * cos(radians(f_end_lat)) * pow(sin(radians(f_end_lng - f_start_lng) / 2), 2) AS a0
  FROM f
)
SELECT ride_id, rideable_type, started_at, ended_at,
  coalesce(start_station_name, 'Unknown') AS start_station_name,
  coalesce(start_station_id, 'Unknown') AS start_station_id,
  coalesce(end_station_name, 'Unknown') AS end_station_name,
  coalesce(end_station_id, 'Unknown') AS end_station_id,
  f_start_lat AS start_lat, f_start_lng AS start_lng, f_end_lat AS end_lat, f_end_lng AS end_lng,
  CASE WHEN member_casual = 'member' THEN 'Subscriber' ELSE 'Customer' END AS user_type,
  TRY_CAST((epoch_us(ended_at) // 1000000) - (epoch_us(started_at) // 1000000) AS INTEGER) AS trip_duration_seconds,
  {_parts_sql('started_at', 'start_')},
  {_parts_sql('ended_at', 'end_')},
  2 * 6371.0 * atan2(sqrt(CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END), sqrt(1 - CASE WHEN a0 > 1 THEN 1.0 ELSE a0 END)) AS trip_distance_km
FROM h
"""


# Reference SQL (DuckDB) of the cleaned trips over ``ride_log``.
CLEAN_TRIPS_SQL = clean_trips_sql(RIDE_DEDUP_SQL)
