"""Monthly ZIP archives of trip CSV files.

An archive is one binary value; it cannot be split, so parallelism comes from
spreading archives over tasks.  Members are streamed line by line inside the
task and emitted in bounded batches, so an archive never has to be expanded
in memory and nothing passes through the Spark driver.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Lines emitted per Arrow batch while expanding an archive.
LINES_PER_BATCH = 50_000


def read_archive_files(spark: SparkSession, folder: str, months: Iterable[str] | None = None) -> DataFrame:
    """Archives stored as ``yyyyMM*.zip`` files in ``folder`` (any Hadoop filesystem).

    Returns ``(file_name, year_month, content)`` like the recorded archive
    table.  Months are selected with a path filter, so other files are never
    opened.
    """
    names = "*.zip" if months is None else f"{{{','.join(sorted(set(months)))}}}*.zip"
    reader = spark.read.format("binaryFile").option("pathGlobFilter", names)
    df = reader.load(folder).select(
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.regexp_extract("path", r"/(\d{6})[^/]*$", 1).alias("year_month"),
        "content",
    )
    return select_months(df, months)


def select_months(archives: DataFrame, months: Iterable[str] | None) -> DataFrame:
    """Archives whose ``year_month`` is among ``months`` (all when ``None``).

    A month with no archive simply contributes no rows.  The filter is pushed
    into the scan.
    """
    if months is None:
        return archives
    wanted = sorted(set(months))
    return archives.filter(F.col("year_month").isin(wanted))


def _member_lines(name: str, month: str, zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[pd.DataFrame]:
    rows: list[tuple[int, str]] = []
    with zf.open(info) as raw:
        for no, data in enumerate(raw, start=1):
            if no == 1:
                continue
            text = data.decode("utf-8", errors="replace").rstrip("\n").rstrip("\r")
            if text == "":
                continue
            rows.append((no, text))
            if len(rows) >= LINES_PER_BATCH:
                yield _batch(month, name, info.filename, rows)
                rows = []
    if rows:
        yield _batch(month, name, info.filename, rows)


def _batch(month: str, name: str, member: str, rows: list[tuple[int, str]]) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "year_month": month,
            "file_name": name,
            "member": member,
            "line_no": pd.array([r[0] for r in rows], dtype="int32"),
            "line": [r[1] for r in rows],
        }
    )


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, month, content in zip(batch["file_name"], batch["year_month"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or not info.filename.endswith(".csv"):
                        continue
                    yield from _member_lines(name, month, zf, info)


def expand_archives(archives: DataFrame) -> DataFrame:
    """Data lines of every CSV member of every archive.

    Input columns: ``file_name``, ``year_month``, ``content``.  Members whose
    names do not end in ``.csv`` (folders, notes) are skipped; each member's
    first line is its header and is dropped, as are empty lines.  Output:
    ``year_month, file_name, member, line_no, line`` with ``line_no`` the
    1-based line position in the member and the line end removed.
    """
    return archives.select("file_name", "year_month", "content").mapInPandas(_expand, LINE_SCHEMA)
