"""The last known place of every bike, kept current while rides stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.schemas import TRIP_SCHEMA
from velostar.streaming.first_copies import disk_state
from velostar.streaming.trips import BatchLog

TRACKED_RIDE_SCHEMA = T.StructType([*TRIP_SCHEMA.fields, T.StructField("bike_id", T.LongType())])


def last_positions(rides: DataFrame) -> DataFrame:
    """``bike_id, station_id, since, ride_id``: where each bike's latest ride ended.

    The latest ride is the one with the latest end, of several the greatest
    ride id, then the lowest station id, a missing one last.  Rides without a
    bike or an end don't count.  As this is a maximum, neither the order of
    the rides, nor repeated ones, nor their grouping into batches matters,
    and an older ride never replaces a newer one.  On a stream the state is
    one row per bike.
    """
    # Stations count from the highest to the lowest: their bytes as hexadecimal digits, each turned round.
    turned = F.concat(F.translate(F.hex(F.encode("end_station_id", "UTF-8")), "0123456789ABCDEF", "FEDCBA9876543210"), F.lit("G"))
    ended = rides.filter(F.col("bike_id").isNotNull() & F.col("ended_at").isNotNull())
    last = ended.groupBy("bike_id").agg(F.max(F.struct("ended_at", "ride_id", turned.alias("turned"), "end_station_id")).alias("last"))
    return last.select("bike_id", F.col("last.end_station_id").alias("station_id"), F.col("last.ended_at").alias("since"), "last.ride_id")


def run_bike_positions(spark: SparkSession, folder: str, root: str) -> None:
    """Bring the positions below ``root`` up to date with the ride files now in ``folder``, then stop.

    Each batch writes all positions to the older of two copies and then its
    number to the batch log, which makes that copy the current one; readers
    never meet a half-written one.
    """
    log = BatchLog(spark, root)

    def write(batch: DataFrame, batch_id: int) -> None:
        if log.has(batch_id):
            # Nothing is written again, but the stream needs the batch's state.
            batch.write.format("noop").mode("overwrite").save()
            return
        batch.write.mode("overwrite").parquet(f"{root}/positions/{batch_id % 2}")
        log.add(batch_id)

    positions = last_positions(spark.readStream.schema(TRACKED_RIDE_SCHEMA).parquet(folder))
    writer = positions.writeStream.foreachBatch(write).outputMode("complete").option("checkpointLocation", f"{root}/_checkpoint")
    with disk_state(spark):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def bike_positions(spark: SparkSession, root: str) -> DataFrame:
    """The current position of every bike, as the last complete batch left it."""
    last = BatchLog(spark, root).batches().agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], "bike_id long, station_id string, since timestamp, ride_id string")
    return spark.read.parquet(f"{root}/positions/{last % 2}")
