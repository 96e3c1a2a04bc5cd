"""Reading the tables of a folder by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from velostar.sources.archives import read_archive_files
from velostar.sources.csv_trips import read_trip_log

# Tables that may also lie in the folder as the files that arrive each month.
FILE_READERS = {"ride_log": read_trip_log, "trip_archives": read_archive_files}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``tables_dir``.

    It is the Parquet table ``<name>.parquet``.  Where that is missing,
    ``ride_log`` is read from the trip CSV files in the folder ``ride_log``,
    and ``trip_archives`` from the ZIP files in the folder ``trip_archives``.

    Filters and column selections made later reach the Parquet scan, so only
    the needed columns and row groups are read.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as error:
        if name not in FILE_READERS or error.getCondition() != "PATH_NOT_FOUND":
            raise
    return FILE_READERS[name](spark, path)
