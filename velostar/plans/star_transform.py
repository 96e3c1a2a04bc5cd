"""Raw trips -> cleaned trips (staged once) -> six star datasets on Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators import star
from velostar.operators.cleaning import clean_trips
from velostar.operators.weather import weather_dim
from velostar.schemas import STAR_LOAD_ORDER, TRIP_COLUMNS, star_schema

# Where each star dataset lives below a star root.
STAR_PATHS = {t: (f"fact/{t}" if t == "trips_fact" else f"dimensions/{t}") for t in STAR_LOAD_ORDER}


def use_micros(spark: SparkSession) -> None:
    """Write Parquet timestamps as INT64 microseconds.

    The legacy INT96 encoding keeps no min/max statistics that readers can
    use, so time-range filters could not skip row groups or files.
    """
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the star table's columns, order and types."""
    schema = star_schema(table)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return it read back.

    Staging cuts the lineage at a durable copy: every later branch reads the
    same rows, none recomputes them, and losing an executor does not send
    the job back to the raw input.
    """
    use_micros(df.sparkSession)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_star(clean: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """The six star tables, lazily, from one cleaned-trip input."""
    return {
        "stations_dim": conform(star.stations_dim(clean), "stations_dim"),
        "users_dim": conform(star.users_dim(clean), "users_dim"),
        "time_dim": conform(star.time_dim(clean), "time_dim"),
        "bikes_dim": conform(star.bikes_dim(clean), "bikes_dim"),
        "weather_dim": weather_dim(clean, responses),
        "trips_fact": conform(star.trips_fact(clean), "trips_fact"),
    }


def write_star(tables: dict[str, DataFrame], root: str, concurrent: int = 6) -> None:
    """Write the star ``tables`` below ``root``, replacing the previous output.

    The writes are independent Spark jobs over the same staged input;
    they are submitted from ``concurrent`` threads so that small dimension
    jobs overlap with the fact instead of waiting for it.
    """
    spark = next(iter(tables.values())).sparkSession
    use_micros(spark)

    def write(t: str) -> None:
        df = tables[t]
        if t == "weather_dim":
            # The dataset keeps the declared columns; the position used to
            # match trips stays with it for joins.
            df = df.select(*[f.name for f in star_schema(t).fields], "latitude", "longitude")
        df.write.mode("overwrite").parquet(f"{root}/{STAR_PATHS[t]}")

    run_concurrently(write, [t for t in STAR_LOAD_ORDER if t in tables], concurrent)


def run_concurrently(fn, items, workers: int) -> list:
    """``fn`` over ``items`` from a pool of threads, each submitting its own Spark jobs.

    Results keep the order of ``items``; the first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def read_star(spark: SparkSession, root: str, tables: Sequence[str] = STAR_LOAD_ORDER) -> dict[str, DataFrame]:
    """The star datasets written below ``root``."""
    return {t: spark.read.parquet(f"{root}/{STAR_PATHS[t]}") for t in tables}


def star_schema_transform(raw: DataFrame, responses: DataFrame, root: str) -> DataFrame:
    """Clean the raw trips once, write the star schema below ``root``, return the fact.

    The cleaned trips are staged under ``root/staged/clean_trips``; the six
    datasets are then derived from that one copy.  Each write replaces the
    previous output of the same dataset.
    """
    clean = stage(clean_trips(raw.select(*TRIP_COLUMNS)), f"{root}/staged/clean_trips")
    write_star(build_star(clean, responses), root)
    return read_star(raw.sparkSession, root)["trips_fact"]


def staged_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned trips staged by ``star_schema_transform`` below ``root``."""
    return spark.read.parquet(f"{root}/staged/clean_trips")


# Trips in one file of the clustered fact, about a quarter of a gigabyte.
TRIPS_PER_FILE = 5_000_000


def clustered_fact_write(fact: DataFrame, path: str, trips_per_file: int = TRIPS_PER_FILE) -> DataFrame:
    """Write the fact range-partitioned and sorted by ``start_time_id``.

    Range partitioning gives every file a time range disjoint from the
    others (NULL start times share the first range), sorting within files
    keeps row-group statistics tight, and microsecond timestamps make those
    statistics usable, so readers skip files and row groups by time.  There
    are as many ranges as the number of trips asks for, so files keep their
    size as the fact grows.  ``fact`` is read three times (for its count, the
    ranges and the write) and should be a written table.
    """
    spark = fact.sparkSession
    use_micros(spark)
    (
        fact.repartitionByRange(max(1, -(-fact.count() // trips_per_file)), F.col("start_time_id").asc_nulls_first())
        .sortWithinPartitions(F.col("start_time_id").asc_nulls_first())
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)


def _star_sql() -> dict[str, str]:
    from velostar.operators.weather import WEATHER_DIM_SQL

    return {
        "stations_dim": star.STATIONS_DIM_SQL,
        "users_dim": star.USERS_DIM_SQL,
        "time_dim": star.TIME_DIM_SQL,
        "bikes_dim": star.BIKES_DIM_SQL,
        "weather_dim": WEATHER_DIM_SQL,
        "trips_fact": star.TRIPS_FACT_SQL,
    }


def _audit_sql() -> tuple[str, str]:
    from velostar.operators.quality import foreign_key_audit_sql, star_key_audit_sql

    tables = _star_sql()
    return star_key_audit_sql(tables), foreign_key_audit_sql(tables)


# Reference SQL (DuckDB) of the key audits over the star tables built from ``ride_log``.
STAR_KEY_AUDIT_SQL, FOREIGN_KEY_AUDIT_SQL = _audit_sql()
