"""The star schema of rides that name their bike and rider."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions.time import parse_date
from velostar.operators import star
from velostar.operators.cleaning import clean_trips_sql, enrich_trips
from velostar.operators.dedup import first_by_order
from velostar.operators.joins import BROADCAST_MAX_ROWS, left_join_nonnull
from velostar.plans.star_transform import conform, read_star, stage, write_star
from velostar.schemas import SURVIVOR_ORDER, TRIP_COLUMNS

# What the rides of a tracked bike-share system tell besides the trip columns.
TRACKED_COLUMNS = ["bike_id", "rider_id", "birth_year", "gender"]


def clean_tracked_rides(rides: DataFrame) -> DataFrame:
    """One cleaned row per ride id, with its bike, rider and the rider's profile.

    Of a ride's copies the first by the survivor order stays; copies that
    agree in it are told apart by bike, rider and profile, NULLs last, so a
    copy that lost its bike gives way to one that names it.
    """
    kept = first_by_order(rides, ["ride_id"], [*SURVIVOR_ORDER, *TRACKED_COLUMNS])
    return enrich_trips(kept, keep=TRACKED_COLUMNS)


def _last_known(column: str) -> Column:
    # Structs compare field by field, a missing start before all others.
    last = F.max(F.when(F.col(column).isNotNull(), F.struct("started_at", "ride_id", column)))
    return last[column]


def riders_dim(clean: DataFrame) -> DataFrame:
    """One row per rider: birth year and gender as last known, by the start of the rides that tell them.

    Each task reduces its own rides first, so a rider or bike with very many
    rides costs one row per task in the shuffle.
    """
    riders = clean.filter(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").cast("string").alias("user_id"))
    return riders.agg(
        F.coalesce(_last_known("birth_year"), F.lit(star.USER_BIRTH_YEAR)).alias("birth_year"),
        F.coalesce(_last_known("gender"), F.lit(star.USER_GENDER)).alias("gender"),
    )


def fleet_dim(clean: DataFrame) -> DataFrame:
    """One row per bike: its type as last known, with the fixed maker and purchase date of the bike dimension."""
    bikes = clean.filter(F.col("bike_id").isNotNull()).groupBy(F.col("bike_id").cast("string").alias("bike_id"))
    return bikes.agg(F.coalesce(_last_known("rideable_type"), F.lit(star.BIKE_TYPE)).alias("bike_type")).select(
        "*", F.lit(star.BIKE_MANUFACTURER).alias("manufacturer"), parse_date(star.BIKE_PURCHASE_DATE).alias("purchase_date")
    )


def tracked_trips_fact(clean: DataFrame) -> DataFrame:
    """The trip fact whose user and bike keys lead to real riders and bikes; NULL where the ride names none."""
    keys = {"user_id": F.col("rider_id").cast("string"), "bike_id": F.col("bike_id").cast("string")}
    fact = clean.filter(F.col("ride_id").isNotNull()).withColumns({f"_{k}": v for k, v in keys.items()})
    named = fact.select(*star.fact_columns(), "_user_id", "_bike_id")
    return named.withColumns({k: F.col(f"_{k}") for k in keys}).drop(*[f"_{k}" for k in keys])


def build_tracked_star(rides: DataFrame, root: str) -> DataFrame:
    """Write the star schema of ``rides`` below ``root``; return the fact with each rider's and bike's attributes.

    The cleaned rides are staged once; fact, users, bikes, stations and times
    are written from that copy and replace earlier output.
    """
    spark = rides.sparkSession
    clean = stage(clean_tracked_rides(rides), f"{root}/staged/clean_trips")
    tables = {
        "users_dim": riders_dim(clean), "bikes_dim": fleet_dim(clean), "stations_dim": star.stations_dim(clean),
        "time_dim": star.time_dim(clean), "trips_fact": tracked_trips_fact(clean),
    }
    write_star({t: conform(df, t) for t, df in tables.items()}, root)
    written = read_star(spark, root, list(tables))
    fact = _with_attributes(written["trips_fact"], written["users_dim"], "user_id", ["birth_year", "gender"])
    return _with_attributes(fact, written["bikes_dim"], "bike_id", ["bike_type"])


def _with_attributes(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``fact`` with a dimension's attributes; a dimension of bounded size goes to all tasks."""
    if dim.count() <= BROADCAST_MAX_ROWS:
        return fact.join(F.broadcast(dim.select(key, *columns)), key, "left").select(*fact.columns, *columns)
    return left_join_nonnull(fact, dim, [(key, key)], columns, "trip_id")


def _tracked_sql() -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in [*SURVIVOR_ORDER, *TRACKED_COLUMNS])
    kept = f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY {order}) AS rn FROM tracked_rides) WHERE rn = 1"

    def last(column: str, key: str) -> str:
        return f"""SELECT {key}, {column} FROM (
  SELECT {key}, {column}, row_number() OVER (PARTITION BY {key} ORDER BY started_at DESC NULLS LAST, ride_id DESC) AS n
  FROM kept WHERE {key} IS NOT NULL AND {column} IS NOT NULL) WHERE n = 1"""

    clean = clean_trips_sql(f"SELECT {', '.join(TRIP_COLUMNS)} FROM kept")
    return f"""
WITH kept AS ({kept}), years AS ({last('birth_year', 'rider_id')}), genders AS ({last('gender', 'rider_id')}), types AS ({last('rideable_type', 'bike_id')})
SELECT f.trip_id, f.start_station_id, f.end_station_id, f.start_time_id, f.end_time_id,
  CAST(k.rider_id AS VARCHAR) AS user_id, CAST(k.bike_id AS VARCHAR) AS bike_id,
  f.trip_duration_seconds, f.trip_distance_km, f.user_type,
  CASE WHEN k.rider_id IS NOT NULL THEN coalesce(y.birth_year, 1990) END AS birth_year,
  CASE WHEN k.rider_id IS NOT NULL THEN coalesce(g.gender, 'Unknown') END AS gender,
  CASE WHEN k.bike_id IS NOT NULL THEN coalesce(t.rideable_type, 'classic') END AS bike_type
FROM ({star.trips_fact_sql(clean)}) f JOIN kept k ON k.ride_id = f.trip_id
LEFT JOIN years y ON y.rider_id = k.rider_id LEFT JOIN genders g ON g.rider_id = k.rider_id LEFT JOIN types t ON t.bike_id = k.bike_id
"""


# Reference SQL (DuckDB) of the fact with the last known rider and bike attributes.
TRACKED_STAR_BUILD_SQL = _tracked_sql()
