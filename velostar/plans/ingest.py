"""Archive landing, incremental trip ingest and the monthly refresh."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.operators.cleaning import enrich_trips
from velostar.operators.joins import broadcast_if_small
from velostar.operators.star import fact_columns
from velostar.schemas import RIDE_LOG_SCHEMA, SURVIVOR_ORDER, TRIP_COLUMNS
from velostar.sources.archives import expand_archives, read_archive_files, select_months
from velostar.sources.csv_trips import parse_trip_lines
from velostar.streaming.first_copies import disk_state, first_copies, with_new_ids


LANDED_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def land_lines(lines: DataFrame, root: str, months: Iterable[str]) -> None:
    """Write CSV data lines to the raw zone, replacing exactly ``months``.

    Each month also gets one row without a line, so a month that has no lines
    any more replaces its earlier landing too; readers leave that row out.
    Other months stay as they are.
    """
    marks = lines.sparkSession.createDataFrame([(m, None, None, None, None) for m in months], LANDED_SCHEMA)
    rows = lines.select(*LANDED_SCHEMA.names).unionByName(marks)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month").parquet(root)


def read_landed(spark: SparkSession, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """Landed lines, optionally of some months only (partition pruning)."""
    df = spark.read.schema(LANDED_SCHEMA).parquet(root).select(*LANDED_SCHEMA.names).filter(F.col("line").isNotNull())
    if months is not None:
        df = df.filter(F.col("year_month").isin(sorted(set(months))))
    return df


def archive_month_ingest(archives: DataFrame, root: str, months: Iterable[str] | None = None) -> DataFrame:
    """Expand the archives of ``months``, or of all months that have one, and land their lines below ``root``.

    Returns the landed lines of those months read back.  A month with no
    archive returns no rows, whatever an earlier run landed for it.
    """
    spark = archives.sparkSession
    if months is None:
        months = [r[0] for r in archives.select("year_month").dropna().distinct().collect()]
    wanted = sorted(set(months))
    if not wanted:
        return spark.createDataFrame([], LANDED_SCHEMA)
    land_lines(expand_archives(select_months(archives, wanted)), root, wanted)
    return read_landed(spark, root, wanted)


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """Trip rows parsed from landed lines, with ``file_name`` and ``member``."""
    return parse_trip_lines(lines, keep=("file_name", "member"))


# Warehouse loads of the incremental ingest are named so, with the number of the batch.
INGEST_LOAD = "ingested-"


class FileLog:
    """Durable record of processed files, one row per file and run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def seen(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path).select("file_name", "run_id")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return self.spark.createDataFrame([], "file_name string, run_id string")
            raise

    def record(self, files: DataFrame, run_id: str) -> None:
        files.select("file_name", F.lit(run_id).alias("run_id")).write.mode("append").parquet(self.path)


def _loads_from_elsewhere(warehouse, accounted: FileLog) -> list[str]:
    """Committed loads of the fact that are neither the ingest's own nor accounted for."""
    loads = warehouse.committed_ids("trips_fact").filter(~F.col("load_id").startswith(INGEST_LOAD))
    done = accounted.seen().select(F.col("file_name").alias("load_id"))
    return sorted(r["load_id"] for r in loads.join(F.broadcast(done), "load_id", "left_anti").collect())


def ingest_new_files(raw: DataFrame, warehouse, files: FileLog, run_id: str, staging: str) -> int:
    """One incremental run: clean the files not seen before and append new trips.

    The files' rows are added to a folder below ``staging`` that a stream
    follows.  Its keyed state holds all trip ids so far, so a run works on its
    own rows and never reads the earlier trips; of a ride's copies the
    earliest file's stays.  Trips that other loads have put into the
    warehouse since the last run are added to the state first.  ``staging``
    has to be the same folder for all runs.

    Each batch of the stream is one load, which is repeated under its id if
    a run stops before the stream has noted it.  The processed files are
    recorded last: if a run stops before that, the next one offers them
    again, and the state finds nothing new in them.  Returns the number of
    new files.
    """
    spark = raw.sparkSession
    # One row per recorded file: broadcast after a size check, so the raw
    # rows are not shuffled by file name, where one file may hold most rows.
    seen = broadcast_if_small(files.seen().select("file_name").distinct())
    new_rows = raw.join(seen, "file_name", "left_anti")
    new_files = new_rows.select("file_name").distinct()
    n_files = new_files.count()
    if n_files == 0:
        return 0
    accounted = FileLog(spark, f"{staging}/loads")
    loads = _loads_from_elsewhere(warehouse, accounted)
    # Their trips count as rides of the file '', which comes before all others.
    known = warehouse.read("trips_fact", loads).select(F.col("trip_id").alias("ride_id"), F.lit("").alias("file_name"))
    offered = new_rows.select(*TRIP_COLUMNS, "file_name").unionByName(known, allowMissingColumns=True)
    offered.write.mode("append").parquet(f"{staging}/offered")

    def load(batch: DataFrame, batch_id: int) -> None:
        path = f"{staging}/fresh/{batch_id}"
        first_copies(batch).filter("file_name != ''").write.mode("overwrite").parquet(path)
        # The batch belongs to the stream's own session; the warehouse works in the caller's.
        fresh = spark.read.parquet(path)
        fact = enrich_trips(fresh.select(*TRIP_COLUMNS)).select(*fact_columns())
        warehouse.load_or_raise({"trips_fact": fact}, f"{INGEST_LOAD}{batch_id}")

    stream = with_new_ids(spark.readStream.schema(RIDE_LOG_SCHEMA).parquet(f"{staging}/offered"))
    writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", f"{staging}/checkpoint")
    with disk_state(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    accounted.record(spark.createDataFrame([(i,) for i in loads], "file_name string"), run_id)
    files.record(new_files, run_id)
    return n_files


def monthly_refresh(archives: DataFrame, responses: DataFrame, warehouse, root: str, month: str) -> DataFrame:
    """Land ``month``, build its star datasets, load them all-or-nothing.

    Landing replaces the month's earlier landing, the datasets replace the
    month's earlier datasets, and the load id is the month's, so a second
    run of the same month adds nothing.  A month with no archive offers
    zero rows to every table and commits.
    """
    from velostar.plans.star_transform import read_star, star_schema_transform

    lines = archive_month_ingest(archives, f"{root}/raw", [month])
    trips = trips_from_lines(lines).select(*TRIP_COLUMNS)
    star_root = f"{root}/star/{month}"
    star_schema_transform(trips, responses, star_root)
    return warehouse.load(read_star(archives.sparkSession, star_root), f"month-{month}")


FOLDER_REPORT = "year_month string, table_name string, rows_offered long, status string, rows_after long"


def refresh_archive_folder(spark: SparkSession, folder: str, responses: DataFrame, warehouse, root: str) -> DataFrame:
    """Run the monthly refresh for each month with a ``yyyyMM*.zip`` file in ``folder``, in ascending order.

    Returns one row per month and table: ``rows_offered``, whether that
    month's load was ``committed`` or ``rolled_back``, and the table's
    ``rows_after`` it.  A month that rolls back doesn't stop later ones.
    Another run over the same ``root`` and warehouse lands and builds the
    months again, but loads none of them twice.

    Months are found by file name; a month's step opens only its own files.
    """
    from velostar.plans.star_transform import run_concurrently

    names = read_archive_files(spark, folder).select("year_month").distinct().collect()
    rows = []
    for month in sorted(r["year_month"] for r in names if r["year_month"]):
        report = monthly_refresh(read_archive_files(spark, folder, [month]), responses, warehouse, root, month).collect()
        after = run_concurrently(lambda r: warehouse.read(r["table_name"]).count(), report, len(report))
        rows += [(month, r["table_name"], r["rows_offered"], r["status"], n) for r, n in zip(report, after, strict=True)]
    return spark.createDataFrame(rows, FOLDER_REPORT)


def _incremental_sql() -> str:
    from velostar.operators.cleaning import clean_trips_sql
    from velostar.operators.dedup import DEDUP_SQL_TEMPLATE
    from velostar.operators.star import trips_fact_sql

    dedup = DEDUP_SQL_TEMPLATE.format(
        cols=", ".join(TRIP_COLUMNS),
        order=", ".join(f"{c} ASC NULLS LAST" for c in ["file_name", *SURVIVOR_ORDER]),
    )
    fact = trips_fact_sql(clean_trips_sql(dedup))
    return f"""
SELECT * FROM loaded_trips
UNION ALL
SELECT * FROM ({fact}) f WHERE trip_id NOT IN (SELECT trip_id FROM loaded_trips WHERE trip_id IS NOT NULL)
"""


# Reference SQL (DuckDB) of the fact after every file has been ingested.
INCREMENTAL_TRIP_INGEST_SQL = _incremental_sql()
