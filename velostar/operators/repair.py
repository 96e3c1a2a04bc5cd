"""Repairs and merges of warehouse tables left dirty by earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.columns import roles
from velostar.operators.dedup import first_by_order
from velostar.schemas import FACT_COLUMNS


def merge_fact(target: DataFrame, source: DataFrame, key: str = "trip_id") -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``.

    Every key of the source keeps exactly its source row; other keys keep
    their target rows with exact repeats collapsed.  Applying the merge again
    with the same source gives the same rows.  Both inputs are read once.
    Repeats collapse on the target's side alone, since the source has one row
    per key, and a window over each key keeps the source side where it exists.
    """
    cols = target.columns
    rows = target.select(*cols).distinct().withColumn("_src", F.lit(0)).unionByName(source.select(*cols, F.lit(1).alias("_src")))
    has_source = F.max("_src").over(Window.partitionBy(key))
    return rows.withColumn("_any", has_source).filter(F.col("_src") == F.col("_any")).select(*cols)


def fact_copies(fact: DataFrame) -> DataFrame:
    """One row per distinct fact row with ``copies`` and a ``conflict`` flag.

    ``conflict`` is true when another distinct row has the same trip id.
    """
    distinct = fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("trip_id"))
    return distinct.withColumn("conflict", versions > 1)


def one_station_row(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """One station row per id, plus every fact station missing from the table.

    An id keeps its lowest (name, latitude, longitude); ``n_variants`` counts
    its distinct rows.  Ids used by trips but absent from the table get a row
    with NULL name and position and ``n_variants`` 0.
    """
    variants = stations.distinct()
    best = first_by_order(variants, ["station_id"], ["station_name", "latitude", "longitude"])
    counts = variants.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_variants"))
    present = best.join(counts, "station_id")
    used = (
        roles(trips, [{"station_id": F.col("start_station_id")}, {"station_id": F.col("end_station_id")}])
        .filter(F.col("station_id").isNotNull())
        .distinct()
    )
    missing = used.join(stations.select("station_id").distinct(), "station_id", "left_anti").select(
        "station_id",
        F.lit(None).cast("string").alias("station_name"),
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.lit(0).cast("long").alias("n_variants"),
    )
    return present.select("station_id", "station_name", "latitude", "longitude", "n_variants").unionByName(missing)


# Reference SQL (DuckDB) of the fact repair report.
LOADED_FACT_REPAIR_SQL = f"""
SELECT {', '.join(FACT_COLUMNS)}, copies, count(*) OVER (PARTITION BY trip_id) > 1 AS conflict
FROM (SELECT {', '.join(FACT_COLUMNS)}, count(*) AS copies FROM loaded_trips GROUP BY ALL) d
"""

# Reference SQL (DuckDB) of the station repair.
STATION_DIM_REPAIR_SQL = """
WITH v AS (SELECT DISTINCT * FROM loaded_stations),
b AS (
  SELECT station_id, station_name, latitude, longitude, count(*) OVER (PARTITION BY station_id) AS n_variants,
    row_number() OVER (PARTITION BY station_id ORDER BY station_name, latitude, longitude) AS rn
  FROM v
),
u AS (
  SELECT start_station_id AS station_id FROM loaded_trips UNION SELECT end_station_id FROM loaded_trips
)
SELECT station_id, station_name, latitude, longitude, n_variants FROM b WHERE rn = 1
UNION ALL
SELECT station_id, NULL, NULL, NULL, 0 FROM u
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM loaded_stations)
"""


def _merge_sql() -> str:
    from velostar.operators.star import TRIPS_FACT_SQL

    return f"""
WITH s AS ({TRIPS_FACT_SQL})
SELECT DISTINCT * FROM loaded_trips WHERE trip_id NOT IN (SELECT trip_id FROM s)
UNION ALL
SELECT * FROM s
"""


# Reference SQL (DuckDB) of the fact merge.
FACT_UPSERT_MERGE_SQL = _merge_sql()


def _append_sql() -> str:
    from velostar.operators.star import TRIPS_FACT_SQL

    return f"SELECT * FROM loaded_trips UNION ALL SELECT * FROM ({TRIPS_FACT_SQL}) f"


# Reference SQL (DuckDB) of the fact after one plain append.
BULK_APPEND_LOAD_SQL = _append_sql()
