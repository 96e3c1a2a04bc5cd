"""Trip CSV: file reads with the fixed schema, and parsing of single lines.

Cells bind by position to the 13 trip columns; an empty cell is NULL, a cell
that does not parse as its type is NULL and its row stays, missing trailing
cells are NULL and extra cells are dropped.  Station ids stay text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.schemas import TRIP_COLUMNS, TRIP_SCHEMA

# Time text in trip files: seconds, then an optional fraction.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"
# CSV dialect of the trip files: comma separated, double quotes, quotes
# escaped by doubling.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_STRING_CELLS = ", ".join(f"`{c}` string" for c in TRIP_COLUMNS)


def read_trip_csv(spark: SparkSession, path: str, strict_header: bool = False) -> DataFrame:
    """Every headered trip file named ``*.csv`` under ``path`` (a file, folder or glob).

    Spark reads the files in parallel, split by size; the declared schema
    means no inference pass.  Cells bind by position; with
    ``strict_header`` a file whose header names other columns is an error.
    """
    return read_trip_log(spark, path, strict_header).drop("file_name")


def read_trip_log(spark: SparkSession, path: str, strict_header: bool = False) -> DataFrame:
    """The trips of ``read_trip_csv`` with the name of their file in ``file_name``."""
    cells = spark.read.schema(_STRING_CELLS).options(header=True, enforceSchema=not strict_header, pathGlobFilter="*.csv", **CSV_OPTIONS).csv(path)
    return cells.select(*[typed_cell(F.col(c), c).alias(c) for c in TRIP_COLUMNS], F.col("_metadata.file_name").alias("file_name"))


def split_cells(line: Column) -> Column:
    """The 13 trip cells of a CSV line as a struct of strings.

    Commas inside double quotes do not split; surrounding quotes are removed.
    """
    return F.from_csv(line, _STRING_CELLS, CSV_OPTIONS)


def cell_count(line: Column) -> Column:
    """Number of cells in a CSV line: commas outside double quotes, plus one."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def typed_cell(cell: Column, column: str) -> Column:
    """A text cell converted to its trip column's type; NULL if it does not parse."""
    kind = TRIP_SCHEMA[column].dataType.typeName()
    if kind == "timestamp":
        return F.try_to_timestamp(cell, F.lit(TIME_PATTERN))
    if kind == "double":
        # The cast also takes the type letters of literals, as in 40.7d.
        return F.when(~cell.rlike(r"[0-9.][dDfF]\s*$"), cell.try_cast("double"))
    return cell


def parse_trip_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Trip rows from a DataFrame of CSV data lines, one row per line."""
    cells = lines.select(*keep, split_cells(F.col(line_col)).alias("_c"))
    return cells.select(
        *[typed_cell(F.col("_c")[c], c).alias(c) for c in TRIP_COLUMNS],
        *keep,
    )
