"""Comparison of the warehouse fact with the trips that the raw files give."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.operators.star import TRIPS_FACT_SQL
from velostar.schemas import FACT_COLUMNS

# Distances that differ by no more than this are equal.
DISTANCE_TOLERANCE = 0.000001
REPAIRS = ["missing", "extra", "different"]


def trip_outcomes(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """``trip_id, month, outcome, warehouse_rows`` for each trip id of either fact.

    ``source`` has each trip once.  Outcomes: ``missing`` from the warehouse,
    ``extra`` there, ``same`` (all its warehouse rows equal the source row) or
    ``different``.  The month is that of the source's start, for extra trips
    of the earliest start in the warehouse.

    Warehouse rows are reduced to distinct ones with their number before the
    join, so a trip loaded very often meets its source row as few versions,
    and the outcomes need no further shuffle.
    """
    values = [c for c in FACT_COLUMNS if c != "trip_id"]
    versions = warehouse.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    loaded = versions.select("trip_id", "copies", *[F.col(c).alias(f"w_{c}") for c in values])
    both = source.select(*FACT_COLUMNS, F.lit(True).alias("in_source")).join(loaded, "trip_id", "full")
    close = F.abs(F.col("trip_distance_km") - F.col("w_trip_distance_km")) <= DISTANCE_TOLERANCE
    same = [F.col(c).eqNullSafe(F.col(f"w_{c}")) | (F.coalesce(close, F.lit(False)) if c == "trip_distance_km" else F.lit(False)) for c in values]
    trips = both.groupBy("trip_id").agg(
        F.max("in_source").alias("in_source"), F.coalesce(F.sum("copies"), F.lit(0)).alias("warehouse_rows"),
        F.every(reduce(lambda a, b: a & b, same)).alias("same"), F.min("start_time_id").alias("start"), F.min("w_start_time_id").alias("w_start"),
    )
    outcome = F.when(F.col("in_source").isNull(), "extra").when(F.col("warehouse_rows") == 0, "missing").when(F.col("same"), "same").otherwise("different")
    start = F.when(F.col("in_source").isNull(), F.col("w_start")).otherwise(F.col("start"))
    return trips.select("trip_id", F.date_format(start, "yyyyMM").alias("month"), outcome.alias("outcome"), "warehouse_rows")


def reconcile(source: DataFrame, warehouse: DataFrame, root: str) -> DataFrame:
    """Write each trip's outcome below ``root`` and return trips and warehouse rows by month and outcome.

    The outcomes are partitioned, so ``trips_to_repair`` reads only those that
    need work.
    """
    outcomes = trip_outcomes(source, warehouse)
    outcomes.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/outcomes")
    written = source.sparkSession.read.schema(outcomes.schema).parquet(f"{root}/outcomes")
    return written.groupBy("month", "outcome").agg(F.count(F.lit(1)).alias("trips"), F.sum("warehouse_rows").alias("warehouse_rows"))


def trips_to_repair(outcomes: DataFrame) -> DataFrame:
    """The trip ids that are missing, extra or different."""
    return outcomes.filter(F.col("outcome").isin(REPAIRS)).select("trip_id", "month", "outcome")


def _reconciliation_sql() -> str:
    values = [c for c in FACT_COLUMNS if c not in ("trip_id", "trip_distance_km")]
    same = " AND ".join(f"s.{c} IS NOT DISTINCT FROM w.{c}" for c in values)
    near = f"(s.trip_distance_km IS NOT DISTINCT FROM w.trip_distance_km OR coalesce(abs(s.trip_distance_km - w.trip_distance_km) <= {DISTANCE_TOLERANCE}, false))"
    return f"""
WITH s AS ({TRIPS_FACT_SQL}), t AS (
  SELECT coalesce(s.trip_id, w.trip_id) AS trip_id,
    strftime(min(CASE WHEN s.trip_id IS NULL THEN w.start_time_id ELSE s.start_time_id END) AT TIME ZONE 'UTC', '%Y%m') AS month,
    CASE WHEN min(s.trip_id) IS NULL THEN 'extra' WHEN min(w.trip_id) IS NULL THEN 'missing' WHEN bool_and({same} AND {near}) THEN 'same' ELSE 'different' END AS outcome,
    count(w.trip_id) AS warehouse_rows
  FROM s FULL JOIN loaded_trips w ON s.trip_id = w.trip_id GROUP BY 1
)
SELECT month, outcome, count(*) AS trips, CAST(sum(warehouse_rows) AS BIGINT) AS warehouse_rows FROM t GROUP BY 1, 2
"""


# Reference SQL (DuckDB) of the comparison of ``loaded_trips`` with the fact built from ``ride_log``.
WAREHOUSE_RECONCILIATION_SQL = _reconciliation_sql()
