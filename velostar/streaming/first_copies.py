"""Rides that no earlier batch of a stream has brought, found by keyed state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.schemas import SURVIVOR_ORDER

# Keyed state on the executors' disks; each batch uploads the state files that it
# added.  A log of changes instead would be replayed from its start by every
# restart.  Counting all rows of the state would look up every key once more.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started within keep their state on disk instead of in memory."""
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def with_new_ids(rides: DataFrame) -> DataFrame:
    """The streamed ``rides`` with a ride id and, for each id that no earlier batch had, a row that marks it as new.

    The keyed state holds ride ids alone, so a batch reads and writes only the
    ids of its own rides, however many came before and however wide they are.
    A batch that runs again after a stop marks the same ids.
    """
    rides = rides.filter(F.col("ride_id").isNotNull())
    new = rides.select("ride_id").dropDuplicates(["ride_id"]).withColumn("is_new", F.lit(True))
    return rides.withColumn("is_new", F.lit(False)).unionByName(new, allowMissingColumns=True)


def first_copies(batch: DataFrame) -> DataFrame:
    """The new rides of a batch of ``with_new_ids``, one row each.

    Of a ride's copies the one of the earliest file stays, then the first by
    the survivor order, NULLs last.
    """
    columns = ["file_name", *SURVIVOR_ORDER]
    # An id's mark comes before its copies, so the row that follows a mark is the first copy of a new ride.
    copies = Window.partitionBy("ride_id").orderBy(F.desc("is_new"), *[F.col(c).asc_nulls_last() for c in columns])
    return batch.withColumn("follows_mark", F.lag("is_new").over(copies)).filter("follows_mark").select("ride_id", *columns)
