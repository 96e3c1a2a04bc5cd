"""Aggregations over the trip fact: stations, riders, time and flows.

Every aggregation is a grouped aggregate that Spark computes in two phases
(partial inside each task, final after the shuffle), so a station holding a
large share of all trips is combined before it moves.  Top-k reports use
``orderBy().limit()``, which Spark runs as a per-task top-k followed by a
merge of at most ``k`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.time import calendar_parts, iso_day_of_week, month_key
from velostar.operators.columns import roles
from velostar.operators.cleaning import CLEAN_TRIPS_SQL
from velostar.operators.star import TRIPS_FACT_SQL


def _mean_minutes(col: str = "trip_duration_seconds") -> F.Column:
    # avg skips NULLs and gives NULL when every value is NULL.
    return F.avg(F.col(col)) / F.lit(60.0)


def trips_per_station(fact: DataFrame) -> DataFrame:
    """Fact trips per start station, ``Unknown`` included."""
    return fact.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips"))


def top_busiest_stations(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` start stations with most trips, most first, ties by id.

    Output ``start_station_id, trips, rank``.  The limit is the report
    itself; the ranking window runs over the ``k`` kept rows only.
    """
    top = trips_per_station(fact).orderBy(F.desc("trips"), F.asc("start_station_id")).limit(k)
    w = Window.orderBy(F.desc("trips"), F.asc("start_station_id"))
    return top.select("start_station_id", "trips", F.row_number().over(w).alias("rank"))


def avg_duration_by_user_type(fact: DataFrame) -> DataFrame:
    """Mean duration in minutes (NULLs skipped, negatives kept) and trips per user type."""
    return fact.groupBy("user_type").agg(
        _mean_minutes().alias("avg_minutes"),
        F.count(F.lit(1)).alias("trips"),
    )


def trip_time_series(fact: DataFrame, time_dim: DataFrame | None = None) -> DataFrame:
    """Trips, mean minutes and total km per (year, month, day, hour) of the start.

    Without a ``time_dim`` the calendar parts are computed from the start
    instant (the same values a time dimension built from these trips holds)
    and the fact is grouped by them directly: each task's partial aggregate
    is one row per hour, so almost nothing is shuffled.  With a
    ``time_dim`` the fact is first reduced to one row per start instant and
    then joined with the dimension for its parts.  Facts without a start
    time form the group with NULL parts.
    """
    measures = [
        F.count(F.lit(1)).alias("trips"),
        _mean_minutes().alias("avg_duration_minutes"),
        F.sum("trip_distance_km").alias("total_distance_km"),
    ]
    if time_dim is None:
        parts = calendar_parts(F.col("start_time_id"))
        return fact.groupBy(*[v.alias(k) for k, v in parts.items()]).agg(*measures)
    per_instant = fact.groupBy("start_time_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("trip_duration_seconds").alias("dur_sum"),
        F.count("trip_duration_seconds").alias("dur_n"),
        F.sum("trip_distance_km").alias("km"),
    )
    dims = time_dim.select(F.col("time_id").alias("start_time_id"), "year", "month", "day", "hour")
    joined = per_instant.join(dims, "start_time_id", "left")
    return joined.groupBy("year", "month", "day", "hour").agg(
        F.sum("n").alias("trips"),
        (F.sum("dur_sum") / F.sum("dur_n") / F.lit(60.0)).alias("avg_duration_minutes"),
        F.sum("km").alias("total_distance_km"),
    )


def station_pair_flows(fact: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, mean duration and distance per station pair."""
    return fact.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_duration_seconds").alias("avg_duration_seconds"),
        F.avg("trip_distance_km").alias("avg_distance_km"),
    ).withColumn("round_trip", F.col("start_station_id") == F.col("end_station_id"))


def station_daily_net_flow(fact: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Departures, arrivals and net inflow per station and UTC day.

    Each trip yields a departure row and an arrival row in one pass
    (``roles``), aggregated once: a single shuffle of partial sums instead
    of two aggregations and a full outer join.
    """
    moves = roles(
        fact,
        [
            {"station_id": F.col("start_station_id"), "day": F.to_date("start_time_id"), "d": F.lit(1), "a": F.lit(0)},
            {"station_id": F.col("end_station_id"), "day": F.to_date("end_time_id"), "d": F.lit(0), "a": F.lit(1)},
        ],
    ).filter((F.col("station_id") != unknown) & F.col("day").isNotNull())
    out = moves.groupBy("station_id", "day").agg(
        F.sum("d").cast("long").alias("departures"),
        F.sum("a").cast("long").alias("arrivals"),
    )
    return out.withColumn("net", F.col("arrivals") - F.col("departures"))


def weekday_hour_profile(fact: DataFrame) -> DataFrame:
    """Trips and mean minutes per user type, ISO weekday and UTC hour of the start."""
    f = fact.filter(F.col("start_time_id").isNotNull())
    return f.groupBy(
        "user_type",
        iso_day_of_week(F.col("start_time_id")).alias("day_of_week"),
        F.hour("start_time_id").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("trips"), _mean_minutes().alias("avg_duration_minutes"))


def weather_condition_usage(joined: DataFrame) -> DataFrame:
    """Trips, mean minutes and mean temperature per start weather condition.

    Input: denormalised trips (see ``velostar.operators.joins``); trips with
    no weather form the NULL group.
    """
    return joined.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("trips"),
        _mean_minutes().alias("avg_duration_minutes"),
        F.avg("temperature_c").alias("avg_temperature_c"),
    )


def monthly_rider_summary(clean: DataFrame) -> DataFrame:
    """Trips, mean minutes and total km per UTC month, user type and bike type."""
    c = clean.filter(F.col("ride_id").isNotNull())
    return c.groupBy(month_key(F.col("started_at")).alias("month"), "user_type", "rideable_type").agg(
        F.count(F.lit(1)).alias("trips"),
        _mean_minutes().alias("avg_duration_minutes"),
        F.sum("trip_distance_km").alias("total_distance_km"),
    )


def monthly_top_stations(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC month, the ``k`` busiest start stations with rank and share.

    Counts are aggregated per (month, station) first; the ranking window then
    partitions those counts by month, one row per station and month.
    """
    f = fact.filter(F.col("start_time_id").isNotNull())
    counts = f.groupBy(month_key(F.col("start_time_id")).alias("month"), "start_station_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    by_month = Window.partitionBy("month")
    ranked = counts.select(
        "month",
        "start_station_id",
        "trips",
        F.row_number().over(by_month.orderBy(F.desc("trips"), F.asc("start_station_id"))).alias("rank"),
        (F.col("trips") / F.sum("trips").over(by_month)).alias("share"),
    )
    return ranked.filter(F.col("rank") <= k).select("month", "rank", "start_station_id", "trips", "share")


def implausible_trip_report(fact: DataFrame, max_seconds: int = 86_400, max_km: float = 8_000.0) -> DataFrame:
    """Fact trips with an impossible duration or distance, and the reasons.

    Reasons, in order: ``no_duration``, ``negative_duration``,
    ``over_one_day`` and ``far`` (a filled (0, 0) end point measures
    thousands of km).
    """
    d = F.col("trip_duration_seconds")
    reasons = F.filter(
        F.array(
            F.when(d.isNull(), F.lit("no_duration")),
            F.when(d < 0, F.lit("negative_duration")),
            F.when(d > max_seconds, F.lit("over_one_day")),
            F.when(F.col("trip_distance_km") > max_km, F.lit("far")),
        ),
        lambda r: r.isNotNull(),
    )
    out = fact.select("trip_id", reasons.alias("reasons"), "trip_duration_seconds", "trip_distance_km")
    return out.filter(F.size("reasons") > 0)


# Speeds above this, in km/h, are not plausible for a bike ride.
MAX_PLAUSIBLE_KMH = 45.0


def rider_speed_profile(clean: DataFrame, max_kmh: float = MAX_PLAUSIBLE_KMH, max_km: float = 8_000.0) -> DataFrame:
    """Mean speed per user type, bike type and UTC start hour, with implausible speeds counted.

    Trips count when they have a ride id, a start, a positive duration and a
    distance under ``max_km`` (a filled (0, 0) end measures thousands of km).
    Output: ``user_type, rideable_type, hour, trips, avg_speed_kmh,
    implausible`` (trips faster than ``max_kmh``).
    """
    c = clean.filter(
        F.col("ride_id").isNotNull()
        & F.col("started_at").isNotNull()
        & (F.col("trip_duration_seconds") > 0)
        & (F.col("trip_distance_km") < max_km)
    )
    speed = F.col("trip_distance_km") / (F.col("trip_duration_seconds") / F.lit(3600.0))
    return c.groupBy("user_type", "rideable_type", F.hour("started_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(speed).alias("avg_speed_kmh"),
        F.count_if(speed > max_kmh).cast("long").alias("implausible"),
    )


def station_rebalancing_need(fact: DataFrame, unknown: str = "Unknown") -> DataFrame:
    """Bikes each station needs at the start of a UTC day so that no hour runs empty.

    Departures count at the start hour, arrivals at the end hour.  Per
    station and day the hourly net inflow is summed in hour order; the
    lowest running total, if negative, is the stock the station needed at
    midnight.  The window runs over at most 24 hourly rows per station and
    day.  Output: ``station_id, day, departures, arrivals,
    lowest_running_net, bikes_needed``.
    """
    moves = roles(
        fact,
        [
            {"station_id": F.col("start_station_id"), "h": F.date_trunc("hour", "start_time_id"), "d": F.lit(-1)},
            {"station_id": F.col("end_station_id"), "h": F.date_trunc("hour", "end_time_id"), "d": F.lit(1)},
        ],
    ).filter((F.col("station_id") != unknown) & F.col("h").isNotNull())
    hourly = moves.groupBy("station_id", F.to_date("h").alias("day"), "h").agg(
        F.count_if(F.col("d") < 0).alias("departures"),
        F.count_if(F.col("d") > 0).alias("arrivals"),
        F.sum("d").alias("net"),
    )
    w = Window.partitionBy("station_id", "day").orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = hourly.withColumn("running", F.sum("net").over(w))
    daily = running.groupBy("station_id", "day").agg(
        F.sum("departures").cast("long").alias("departures"),
        F.sum("arrivals").cast("long").alias("arrivals"),
        F.min("running").cast("long").alias("lowest_running_net"),
    )
    return daily.withColumn("bikes_needed", F.greatest(F.lit(0).cast("long"), -F.col("lowest_running_net")))


_FACT = f"({TRIPS_FACT_SQL})"

# Reference SQL (DuckDB) of trips per start station.
TRIPS_PER_STATION_SQL = f"SELECT start_station_id, count(*) AS trips FROM {_FACT} f GROUP BY 1"

# Reference SQL (DuckDB) of the ten busiest start stations.
TOP_BUSIEST_STATIONS_SQL = f"""
SELECT start_station_id, trips, CAST(row_number() OVER (ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank
FROM ({TRIPS_PER_STATION_SQL}) s
ORDER BY trips DESC, start_station_id LIMIT 10
"""

# Reference SQL (DuckDB) of mean minutes per user type.
AVG_DURATION_BY_USER_TYPE_SQL = f"""
SELECT user_type, avg(trip_duration_seconds) / 60.0 AS avg_minutes, count(*) AS trips
FROM {_FACT} f GROUP BY 1
"""

# Reference SQL (DuckDB) of the hourly time series.
TRIP_TIME_SERIES_SQL = f"""
SELECT CAST(year(u) AS INTEGER) AS year, CAST(month(u) AS INTEGER) AS month,
  CAST(day(u) AS INTEGER) AS day, CAST(hour(u) AS INTEGER) AS hour,
  count(*) AS trips, avg(trip_duration_seconds) / 60.0 AS avg_duration_minutes,
  sum(trip_distance_km) AS total_distance_km
FROM (SELECT *, start_time_id AT TIME ZONE 'UTC' AS u FROM {_FACT} f) x
GROUP BY 1, 2, 3, 4
"""

# Reference SQL (DuckDB) of the origin-destination matrix.
STATION_PAIR_FLOWS_SQL = f"""
SELECT start_station_id, end_station_id, count(*) AS trips,
  avg(trip_duration_seconds) AS avg_duration_seconds, avg(trip_distance_km) AS avg_distance_km,
  start_station_id = end_station_id AS round_trip
FROM {_FACT} f GROUP BY 1, 2
"""

# Reference SQL (DuckDB) of the daily net flow per station.
STATION_DAILY_NET_FLOW_SQL = f"""
WITH m AS (
  SELECT start_station_id AS station_id, CAST(start_time_id AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS d, 0 AS a FROM {_FACT} f
  UNION ALL
  SELECT end_station_id, CAST(end_time_id AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM {_FACT} g
)
SELECT station_id, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(sum(a) - sum(d) AS BIGINT) AS net
FROM m WHERE station_id <> 'Unknown' AND day IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) of the weekday and hour profile.
WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT user_type, CAST(isodow(u) AS INTEGER) AS day_of_week, CAST(hour(u) AS INTEGER) AS hour,
  count(*) AS trips, avg(trip_duration_seconds) / 60.0 AS avg_duration_minutes
FROM (SELECT *, start_time_id AT TIME ZONE 'UTC' AS u FROM {_FACT} f WHERE start_time_id IS NOT NULL) x
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) of the monthly rider summary.
MONTHLY_RIDER_SUMMARY_SQL = f"""
SELECT strftime(started_at AT TIME ZONE 'UTC', '%Y%m') AS month, user_type, rideable_type,
  count(*) AS trips, avg(trip_duration_seconds) / 60.0 AS avg_duration_minutes,
  sum(trip_distance_km) AS total_distance_km
FROM ({CLEAN_TRIPS_SQL}) c WHERE ride_id IS NOT NULL GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) of the monthly top ten stations.
MONTHLY_TOP_STATIONS_SQL = f"""
WITH c AS (
  SELECT strftime(start_time_id AT TIME ZONE 'UTC', '%Y%m') AS month, start_station_id, count(*) AS trips
  FROM {_FACT} f WHERE start_time_id IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank,
    start_station_id, trips, trips / sum(trips) OVER (PARTITION BY month) AS share
  FROM c
)
SELECT * FROM r WHERE rank <= 10
"""

# Reference SQL (DuckDB) of the implausible trip report.
IMPLAUSIBLE_TRIP_REPORT_SQL = f"""
SELECT trip_id, reasons, trip_duration_seconds, trip_distance_km FROM (
  SELECT trip_id, trip_duration_seconds, trip_distance_km,
    list_filter([
      CASE WHEN trip_duration_seconds IS NULL THEN 'no_duration' END,
      CASE WHEN trip_duration_seconds < 0 THEN 'negative_duration' END,
      CASE WHEN trip_duration_seconds > 86400 THEN 'over_one_day' END,
      CASE WHEN trip_distance_km > 8000 THEN 'far' END], lambda x: x IS NOT NULL) AS reasons
  FROM {_FACT} f
) WHERE len(reasons) > 0
"""

# Reference SQL (DuckDB) of the speed profile.
RIDER_SPEED_PROFILE_SQL = f"""
SELECT user_type, rideable_type, CAST(hour(started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trips,
  avg(trip_distance_km / (trip_duration_seconds / 3600.0)) AS avg_speed_kmh,
  CAST(count(*) FILTER (WHERE trip_distance_km / (trip_duration_seconds / 3600.0) > 45.0) AS BIGINT) AS implausible
FROM ({CLEAN_TRIPS_SQL}) c
WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND trip_duration_seconds > 0 AND trip_distance_km < 8000
GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB) of the rebalancing need.
STATION_REBALANCING_NEED_SQL = f"""
WITH m AS (
  SELECT start_station_id AS station_id, date_trunc('hour', start_time_id AT TIME ZONE 'UTC') AS h, -1 AS d FROM {_FACT} f
  UNION ALL
  SELECT end_station_id, date_trunc('hour', end_time_id AT TIME ZONE 'UTC'), 1 FROM {_FACT} g
), hr AS (
  SELECT station_id, CAST(h AS DATE) AS day, h, count(*) FILTER (WHERE d < 0) AS departures,
    count(*) FILTER (WHERE d > 0) AS arrivals, sum(d) AS net
  FROM m WHERE station_id <> 'Unknown' AND h IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT *, sum(net) OVER (PARTITION BY station_id, day ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM hr
)
SELECT station_id, day, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
  CAST(min(running) AS BIGINT) AS lowest_running_net, CAST(greatest(0, -min(running)) AS BIGINT) AS bikes_needed
FROM r GROUP BY 1, 2
"""
