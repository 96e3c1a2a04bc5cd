"""How rain changes the number of departures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.weather import parse_weather
from velostar.operators.joins import broadcast_if_small
from velostar.operators.star import TRIPS_FACT_SQL
from velostar.operators.weather import PARSED_ANSWERS_SQL

HOUR = 3600


def rated_hours(answers: DataFrame) -> DataFrame:
    """``clock_hour, hour_of_day, rainy, dry_hours, rainy_hours`` for each clock hour with a usable answer.

    Of several answers for an hour the latest counts.  The last two columns
    count the hours of each kind at that hour of day.  Rainy hours without any
    dry hour to compare them with are left out.
    """
    parsed = answers.withColumn("p", parse_weather(F.col("status"), F.col("body"))).filter("p.ok")
    hours = parsed.groupBy(F.floor(F.col("dt") / HOUR).alias("clock_hour")).agg(
        F.max_by(F.col("p.precipitation_mm") > 0, F.struct("fetched_at", "lookup_id")).alias("rainy")
    )
    like = Window.partitionBy("hour_of_day")
    rated = hours.withColumn("hour_of_day", F.pmod("clock_hour", F.lit(24))).withColumns(
        {"dry_hours": F.count_if(~F.col("rainy")).over(like), "rainy_hours": F.count_if("rainy").over(like)}
    )
    return rated.filter("dry_hours > 0")


def weather_sensitivity(fact: DataFrame, answers: DataFrame) -> DataFrame:
    """Per start station, departures in rainy hours against those expected from dry hours at the same time of day.

    ``ratio`` is 1 if rain changes nothing, and NULL where nothing was
    expected.  Trips are first counted per station and clock hour.
    """
    trips = fact.filter("start_time_id is not null and start_station_id != 'Unknown'")
    clock_hour = F.floor(F.unix_seconds("start_time_id") / HOUR).alias("clock_hour")
    counts = trips.groupBy(F.col("start_station_id").alias("station_id"), clock_hour).agg(F.count(F.lit(1)).alias("n"))
    rated = counts.join(broadcast_if_small(rated_hours(answers)), "clock_hour", "left")
    expected = F.col("n") * F.col("rainy_hours") / F.col("dry_hours")
    sums = rated.groupBy("station_id").agg(
        F.coalesce(F.sum(F.when(F.col("rainy"), F.col("n"))), F.lit(0)).cast("long").alias("rainy_departures"),
        F.coalesce(F.sum(F.when(~F.col("rainy"), expected)), F.lit(0.0)).alias("expected_departures"),
    )
    ratio = F.when(F.col("expected_departures") > 0, F.col("rainy_departures") / F.col("expected_departures"))
    return sums.withColumn("ratio", ratio)


# Reference SQL (DuckDB) of the comparison, hour by hour.
WEATHER_SENSITIVITY_SQL = f"""
WITH h AS (
  SELECT dt // 3600 AS clock_hour, dt // 3600 % 24 AS hod, coalesce(r, 0) > 0 AS rainy
  FROM ({PARSED_ANSWERS_SQL.replace("weather_responses", "city_weather")}) a WHERE ok
  QUALIFY row_number() OVER (PARTITION BY dt // 3600 ORDER BY fetched_at DESC, lookup_id DESC) = 1
), t AS (
  SELECT start_station_id AS station_id, epoch_us(start_time_id) // 3600000000 AS clock_hour
  FROM ({TRIPS_FACT_SQL}) f WHERE start_time_id IS NOT NULL AND start_station_id <> 'Unknown'
), dry AS (SELECT hod, count(*) AS hours FROM h WHERE NOT rainy GROUP BY 1),
means AS (
  SELECT station_id, hod, count(*) / any_value(hours) AS mean FROM t JOIN h USING (clock_hour) JOIN dry USING (hod) WHERE NOT rainy GROUP BY 1, 2
), expected AS (SELECT station_id, sum(mean) AS e FROM means JOIN h USING (hod) WHERE rainy GROUP BY 1),
rainy AS (SELECT station_id, count(*) AS n FROM t JOIN h USING (clock_hour) JOIN dry USING (hod) WHERE rainy GROUP BY 1)
SELECT station_id, coalesce(n, 0) AS rainy_departures, CAST(coalesce(e, 0) AS DOUBLE) AS expected_departures,
  CASE WHEN e > 0 THEN coalesce(n, 0) / e END AS ratio
FROM (SELECT DISTINCT station_id FROM t) s LEFT JOIN rainy USING (station_id) LEFT JOIN expected USING (station_id)
"""
