"""Streaming ingest of arriving trip files, exactly once across restarts.

Trip files land in a folder in ascending name order.  A streaming query
reads the folder with a checkpoint, so each file is taken once.  Its keyed
state holds the ride ids of earlier batches, so only new rides, one copy each,
are handled:

1. if the batch id is already in the batch log, the batch was fully handled
   before a stop and is skipped;
2. each output is written to its ``batch_id`` partition, replacing whatever
   a failed attempt of the same batch left;
3. the batch id is appended to the batch log, which makes its partitions
   visible.

No step reads what earlier batches wrote, so a batch costs the same after
years of trips as on the first day.

Readers keep only partitions of logged batches.  Derived outputs (counts per
station, hourly windows, weather) are made from the batch's stored fact rows
in step 2 and merged when read, so they survive restarts exactly like these.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.cleaning import enrich_trips
from velostar.operators.joins import left_join_nonnull
from velostar.operators.star import fact_columns
from velostar.operators.weather import PARSED_COLUMNS, latest_answers
from velostar.schemas import RIDE_LOG_SCHEMA, TRIP_COLUMNS
from velostar.streaming.first_copies import disk_state, first_copies, with_new_ids

# A derived output: name and a function of the new fact rows with their start
# positions, returning the rows to store for the batch.
Derived = tuple[str, Callable[[DataFrame], DataFrame]]

# Stored beside the fact columns for the derived outputs.
START_POSITION = ["start_lat", "start_lng"]


class BatchLog:
    """Durable list of handled micro-batch ids below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_batches"

    def batches(self) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path).select("batch_id")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self.spark.createDataFrame([], "batch_id long")

    def has(self, batch_id: int) -> bool:
        return not self.batches().filter(F.col("batch_id") == batch_id).isEmpty()

    def add(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.path)


def committed(spark: SparkSession, root: str, output: str) -> DataFrame:
    """The rows of ``output`` written by handled batches."""
    df = spark.read.parquet(f"{root}/{output}")
    if output == "fact":
        df = df.drop(*START_POSITION)
    return df.join(BatchLog(spark, root).batches(), "batch_id", "left_semi").drop("batch_id")


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def trip_batch_handler(root: str, derived: Sequence[Derived] = (), raw_output: bool = False):
    """The ``foreachBatch`` function of the trip ingest stream, which gets rides that are new.

    With ``raw_output`` the stored rows are the raw rides (13 trip columns
    and ``file_name``) instead of fact rows.
    """
    main = "rides" if raw_output else "fact"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = BatchLog(spark, root)
        if log.has(batch_id):
            # Nothing is written again, but the stream needs the batch's state.
            batch.write.format("noop").mode("overwrite").save()
            return
        # The first write takes the rides from the stream's state, so it is the only one that reads ``batch``.
        if raw_output:
            _write_partition(batch.select(*TRIP_COLUMNS, "file_name"), f"{root}/{main}", batch_id)
        else:
            clean = enrich_trips(batch.select(*TRIP_COLUMNS))
            _write_partition(clean.select(*fact_columns(), *START_POSITION), f"{root}/{main}", batch_id)
        if derived and not raw_output:
            fact = spark.read.parquet(f"{root}/{main}/batch_id={batch_id}")
            for name, fn in derived:
                _write_partition(fn(fact), f"{root}/{name}", batch_id)
        log.add(batch_id)

    return handle


def trip_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw trip rows (with ``file_name``) from Parquet files in ``folder``."""
    reader = spark.readStream.schema(RIDE_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_trip_ingest(
    spark: SparkSession,
    folder: str,
    root: str,
    derived: Sequence[Derived] = (),
    raw_output: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Process every file now in ``folder`` that earlier runs have not, then stop.

    ``root`` holds the stream checkpoint, the batch log and the outputs; a
    later call with the same ``root`` resumes where this one stopped.
    """
    stream = with_new_ids(trip_file_stream(spark, folder, files_per_batch))
    handle = trip_batch_handler(root, derived, raw_output)
    writer = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: handle(first_copies(batch), batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
    )
    with disk_state(spark):
        query = writer.start()
    query.awaitTermination()


# -- derived outputs ------------------------------------------------------


def station_counts_output(fact: DataFrame) -> DataFrame:
    """Per batch: new trips per start station."""
    return fact.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips"))


def hourly_output(fact: DataFrame) -> DataFrame:
    """Per batch: new trips per start station and UTC hour window."""
    f = fact.filter(F.col("start_time_id").isNotNull())
    return f.groupBy("start_station_id", F.window("start_time_id", "1 hour")["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def weather_output(answers_path: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Per batch: new trips with the recorded weather at their start.

    ``answers_path`` holds answers already reduced to one per key (see
    ``stage_answers``); the static side is read per batch and joined on
    position and start second.
    """

    def enrich(fact: DataFrame) -> DataFrame:
        answers = fact.sparkSession.read.parquet(answers_path)
        keyed = fact.select(
            "trip_id",
            "start_time_id",
            F.col("start_lat").alias("latitude"),
            F.col("start_lng").alias("longitude"),
            F.unix_seconds("start_time_id").alias("dt"),
        )
        joined = left_join_nonnull(
            keyed,
            answers,
            [("latitude", "latitude"), ("longitude", "longitude"), ("dt", "dt")],
            PARSED_COLUMNS,
            "trip_id",
        )
        return joined.select("trip_id", "start_time_id", *PARSED_COLUMNS)

    return enrich


def stage_answers(responses: DataFrame, path: str) -> str:
    """Write the recorded answers reduced to one per key, for stream-static joins."""
    latest_answers(responses).write.mode("overwrite").parquet(path)
    return path


def station_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running trips per start station over all handled batches."""
    return committed(spark, root, "station_counts").groupBy("start_station_id").agg(F.sum("trips").alias("trips"))


def hourly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips per start station and hour window over all handled batches."""
    return committed(spark, root, "hourly").groupBy("start_station_id", "window_start").agg(F.sum("trips").alias("trips"))


def ahead_of_file() -> Column:
    """Whether a ride is dated after the month that its file covers, as a wrong clock dates it.

    The month opens the file's name; a name without one says nothing.
    """
    month = F.try_to_timestamp(F.substring("file_name", 1, 6), F.lit("yyyyMM"))
    return F.coalesce(F.col("started_at") >= F.add_months(month, 1), F.lit(False))


def hourly_trips_with_watermark(stream: DataFrame, lateness: str = "7 days") -> DataFrame:
    """Hourly trips per start station over a raw trip stream, dropping late rows.

    Rides dated ahead of their file's month are left out: one of them would
    move the watermark months ahead, and all rides before it would be late.

    Native stateful streaming: repeated ride ids are dropped within the
    lateness bound, the event time is the ride start, and a window's count is
    emitted once the watermark (latest start seen minus ``lateness``) passes
    its end; rows older than the watermark are dropped.  State lives in the
    query's checkpoint and survives restarts.
    """
    trips = (
        stream.filter(F.col("ride_id").isNotNull() & F.col("started_at").isNotNull() & ~ahead_of_file())
        .withWatermark("started_at", lateness)
        .dropDuplicatesWithinWatermark(["ride_id"])
        .select(F.coalesce(F.col("start_station_id"), F.lit("Unknown")).alias("start_station_id"), "started_at")
    )
    counts = trips.groupBy("start_station_id", F.window("started_at", "1 hour")).agg(F.count(F.lit(1)).alias("trips"))
    return counts.select("start_station_id", F.col("window.start").alias("window_start"), "trips")


def run_watermarked_hourly(spark: SparkSession, folder: str, root: str, lateness: str = "7 days") -> None:
    """Process the files now in ``folder`` into a Parquet sink below ``root``.

    ``hourly`` holds the counts, ``ahead`` the rides dated ahead of their file.
    """
    aside = (
        trip_file_stream(spark, folder)
        .filter(ahead_of_file())
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoint_ahead")
        .option("path", f"{root}/ahead")
        .trigger(availableNow=True)
        .start()
    )
    aside.awaitTermination()
    q = (
        hourly_trips_with_watermark(trip_file_stream(spark, folder), lateness)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .option("path", f"{root}/hourly")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
