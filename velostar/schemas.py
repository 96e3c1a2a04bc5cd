"""Schemas and table contracts of the trip data and the star schema."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 columns of a monthly trip CSV file, in file order.
TRIP_COLUMNS = [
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
    "member_casual",
]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType()),
        T.StructField("rideable_type", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_id", T.StringType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_id", T.StringType()),
        T.StructField("start_lat", T.DoubleType()),
        T.StructField("start_lng", T.DoubleType()),
        T.StructField("end_lat", T.DoubleType()),
        T.StructField("end_lng", T.DoubleType()),
        T.StructField("member_casual", T.StringType()),
    ]
)

# Raw trips as recorded: the trip columns plus the file each row came from.
RIDE_LOG_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("file_name", T.StringType())])

# Column order in which duplicate copies of a ride are ranked; the first wins.
SURVIVOR_ORDER = [
    "started_at",
    "ended_at",
    "rideable_type",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]

# Weather provider answer fields that the jobs read.
WEATHER_BODY_SCHEMA = "main: struct<temp: double>, rain: struct<`1h`: double>, weather: array<struct<main: string>>"

WEATHER_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("lookup_id", T.LongType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("dt", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Star tables: (column, declared type) in declared order.  Declared types are
# the warehouse's; varchar(n) bounds the length in characters.
STAR_TABLES: dict[str, list[tuple[str, str]]] = {
    "stations_dim": [
        ("station_id", "varchar(255)"),
        ("station_name", "varchar(255)"),
        ("latitude", "double"),
        ("longitude", "double"),
    ],
    "users_dim": [
        ("user_id", "varchar(255)"),
        ("birth_year", "int"),
        ("gender", "varchar(50)"),
    ],
    "time_dim": [
        ("time_id", "timestamp"),
        ("year", "int"),
        ("month", "int"),
        ("day", "int"),
        ("hour", "int"),
        ("day_of_week", "int"),
        ("is_weekend", "boolean"),
    ],
    "bikes_dim": [
        ("bike_id", "varchar(255)"),
        ("bike_type", "varchar(50)"),
        ("manufacturer", "varchar(255)"),
        ("purchase_date", "date"),
    ],
    "weather_dim": [
        ("time_id", "timestamp"),
        ("temperature_c", "double"),
        ("precipitation_mm", "double"),
        ("weather_condition", "varchar(255)"),
    ],
    "trips_fact": [
        ("trip_id", "varchar(255)"),
        ("start_station_id", "varchar(255)"),
        ("end_station_id", "varchar(255)"),
        ("start_time_id", "timestamp"),
        ("end_time_id", "timestamp"),
        ("user_id", "varchar(255)"),
        ("bike_id", "varchar(255)"),
        ("trip_duration_seconds", "int"),
        ("trip_distance_km", "double"),
        ("user_type", "varchar(50)"),
    ],
}

# Load order of the star tables: dimensions before the fact.
STAR_LOAD_ORDER = ["stations_dim", "users_dim", "time_dim", "bikes_dim", "weather_dim", "trips_fact"]

# Primary key of each star table.
PRIMARY_KEYS = {
    "stations_dim": "station_id",
    "users_dim": "user_id",
    "time_dim": "time_id",
    "bikes_dim": "bike_id",
    "weather_dim": "time_id",
    "trips_fact": "trip_id",
}

# Declared foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS = [
    ("trips_fact", "start_station_id", "stations_dim", "station_id"),
    ("trips_fact", "end_station_id", "stations_dim", "station_id"),
    ("trips_fact", "start_time_id", "time_dim", "time_id"),
    ("trips_fact", "end_time_id", "time_dim", "time_id"),
    ("trips_fact", "user_id", "users_dim", "user_id"),
    ("trips_fact", "bike_id", "bikes_dim", "bike_id"),
    ("weather_dim", "time_id", "time_dim", "time_id"),
]

FACT_COLUMNS = [c for c, _ in STAR_TABLES["trips_fact"]]


def spark_type(declared: str) -> T.DataType:
    """The Spark type that stores a declared column type."""
    if declared.startswith("varchar"):
        return T.StringType()
    return {
        "double": T.DoubleType(),
        "int": T.IntegerType(),
        "timestamp": T.TimestampType(),
        "boolean": T.BooleanType(),
        "date": T.DateType(),
    }[declared]


def star_schema(table: str) -> T.StructType:
    """Spark schema of a star table, in declared column order."""
    return T.StructType([T.StructField(c, spark_type(t)) for c, t in STAR_TABLES[table]])


def varchar_limits(table: str) -> dict[str, int]:
    """Declared maximum length, in characters, of each varchar column."""
    return {c: int(t[8:-1]) for c, t in STAR_TABLES[table] if t.startswith("varchar")}
