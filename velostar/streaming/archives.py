"""Streaming landing of arriving monthly archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.plans.ingest import LANDED_SCHEMA
from velostar.sources.archives import expand_archives

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def archive_stream(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """Arriving archives as ``(file_name, year_month, content)``.

    ``fmt='binaryFile'`` watches a folder of ``.zip`` files; ``'parquet'``
    reads archive records already stored as Parquet.
    """
    if fmt == "binaryFile":
        raw = spark.readStream.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
        return raw.select(
            F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
            F.regexp_extract("path", r"/(\d{6})[^/]*$", 1).alias("year_month"),
            "content",
        )
    return spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def land_batch(root: str):
    """``foreachBatch`` function: expand the batch's archives and land their lines.

    Lines are partitioned by month and archive, and each archive's partition
    is replaced on write, so a batch replayed after a stop lands the same
    lines again instead of adding them twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = expand_archives(batch).withColumn("archive", F.col("file_name"))
        lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month", "archive").parquet(f"{root}/lines")

    return handle


def run_archive_landing(spark: SparkSession, folder: str, root: str, fmt: str = "parquet") -> None:
    """Land every archive now in ``folder`` not landed by an earlier run, then stop."""
    q = (
        archive_stream(spark, folder, fmt)
        .writeStream.foreachBatch(land_batch(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """All landed lines: ``year_month, file_name, member, line_no, line``."""
    # With the declared schema, a month stays text; inferred from folder names it would be a number.
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{root}/lines").select("year_month", "file_name", "member", "line_no", "line")
