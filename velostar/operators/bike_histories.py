"""What rides that name their bike and rider tell: standing bikes, relocations and returning riders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.operators.dedup import first_by_order
from velostar.schemas import SURVIVOR_ORDER

# Order among the copies of a ride: that of raw trips, then the bike and the rider.
TRACKED_ORDER = [*SURVIVOR_ORDER, "bike_id", "rider_id", "birth_year", "gender"]


def one_row_per_ride(tracked: DataFrame) -> DataFrame:
    """Exactly one row per ``ride_id``, the first copy by ``TRACKED_ORDER``."""
    return first_by_order(tracked, ["ride_id"], TRACKED_ORDER)


def followed_rides(tracked: DataFrame) -> DataFrame:
    """Rides that end before the same bike's next one starts, with ``next_station_id`` and ``next_started_at``.

    Rides without a bike or a start are left out first.  A ride that overlaps
    the next one, or has no end, tells nothing about where the bike stood.
    """
    rides = one_row_per_ride(tracked).filter("bike_id is not null and started_at is not null")
    following = Window.partitionBy("bike_id").orderBy("started_at", "ride_id")
    rides = rides.select(
        "ride_id",
        "bike_id",
        "started_at",
        "ended_at",
        "end_station_id",
        F.lead("start_station_id").over(following).alias("next_station_id"),
        F.lead("started_at").over(following).alias("next_started_at"),
    )
    return rides.filter(F.col("ended_at").between(F.col("started_at"), F.col("next_started_at")))


def station_dwell_times(tracked: DataFrame) -> DataFrame:
    """Per station and UTC hour of arrival, how many bikes stood there until their next ride, and for how many minutes."""
    stands = followed_rides(tracked).filter("end_station_id = next_station_id")
    seconds = F.unix_seconds("next_started_at") - F.unix_seconds("ended_at")
    return stands.groupBy(F.col("end_station_id").alias("station_id"), F.hour("ended_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("stands"),
        (F.avg(seconds) / 60).alias("avg_minutes"),
        (F.median(seconds) / 60).alias("median_minutes"),
    )


def bike_relocation_log(tracked: DataFrame) -> DataFrame:
    """Bikes whose next ride starts at another station than the last one ended: somebody moved them in between."""
    return followed_rides(tracked).filter("end_station_id != next_station_id").select(
        "ride_id",
        "bike_id",
        F.col("end_station_id").alias("from_station_id"),
        F.col("next_station_id").alias("to_station_id"),
        F.col("ended_at").alias("left_at"),
        F.col("next_started_at").alias("found_at"),
    )


def rider_retention_cohorts(tracked: DataFrame) -> DataFrame:
    """Per month of first ride and month, the cohort's riders who rode in it and their share.

    Rides are reduced to one row per rider and month before riders are
    grouped, so a busy rider costs no more than a rare one.
    """
    rides = one_row_per_ride(tracked).filter("rider_id is not null and started_at is not null")
    months = rides.select("rider_id", F.date_format("started_at", "yyyyMM").alias("month")).distinct()
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("rider_id")))
    active = joined.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_riders"))
    # All riders of a cohort rode in its own month, which is its first.
    riders = F.first("active_riders").over(Window.partitionBy("cohort").orderBy("month"))
    sized = active.withColumn("cohort_riders", riders)
    return sized.select("cohort", "month", "cohort_riders", "active_riders", (F.col("active_riders") / F.col("cohort_riders")).alias("share"))


_RIDES_SQL = f"""
SELECT * FROM tracked_rides
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in TRACKED_ORDER)}) = 1
"""

_FOLLOWED_SQL = f"""
SELECT * FROM (
  SELECT *, lead(start_station_id) OVER w AS next_station_id, lead(started_at) OVER w AS next_started_at
  FROM ({_RIDES_SQL}) r WHERE bike_id IS NOT NULL AND started_at IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY started_at, ride_id)
) x WHERE ended_at >= started_at AND ended_at <= next_started_at
"""

# Reference SQL (DuckDB) of the standing times.
STATION_DWELL_TIMES_SQL = f"""
SELECT end_station_id AS station_id, CAST(extract(hour FROM ended_at AT TIME ZONE 'UTC') AS INTEGER) AS hour,
  count(*) AS stands, avg(s) / 60 AS avg_minutes, median(s) / 60 AS median_minutes
FROM (SELECT *, epoch_us(next_started_at) // 1000000 - epoch_us(ended_at) // 1000000 AS s FROM ({_FOLLOWED_SQL}) f) g
WHERE end_station_id = next_station_id GROUP BY 1, 2
"""

# Reference SQL (DuckDB) of the relocation log.
BIKE_RELOCATION_LOG_SQL = f"""
SELECT ride_id, bike_id, end_station_id AS from_station_id, next_station_id AS to_station_id, ended_at AS left_at, next_started_at AS found_at
FROM ({_FOLLOWED_SQL}) f WHERE end_station_id <> next_station_id
"""

# Reference SQL (DuckDB) of the retention cohorts.
RIDER_RETENTION_COHORTS_SQL = f"""
WITH m AS (
  SELECT DISTINCT rider_id, strftime(started_at AT TIME ZONE 'UTC', '%Y%m') AS month
  FROM ({_RIDES_SQL}) r WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
), c AS (SELECT rider_id, min(month) AS cohort FROM m GROUP BY 1),
n AS (SELECT cohort, count(*) AS cohort_riders FROM c GROUP BY 1)
SELECT cohort, month, cohort_riders, count(*) AS active_riders, count(*) / cohort_riders AS share
FROM m JOIN c USING (rider_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_riders
"""
