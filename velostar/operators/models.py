"""Learned models over trips: duration, rider kind and station demand.

Models are Spark ML pipelines, so feature building, training and scoring run
distributed; nothing is collected to the driver but the fitted model.
Training uses trips that start before a cut-off instant and scoring every
kept trip that starts at or after it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.functions.weather import FALLBACK_CONDITION
from velostar.functions.time import duration_seconds, iso_day_of_week
from velostar.functions.geo import haversine_km
from velostar.functions.trips import fill_coordinate
from velostar.session import shared_root

# Trips before this UTC instant train; later ones are scored.
DEFAULT_CUTOFF = _dt.datetime(2024, 5, 1, tzinfo=_dt.timezone.utc)


def _cut(cutoff: _dt.datetime) -> F.Column:
    # The instant as UTC text, read in the session zone (pinned to UTC).
    return F.lit(cutoff.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def _time_features(ts: str) -> dict[str, F.Column]:
    t = F.col(ts)
    hour = F.hour(t) + F.minute(t) / 60.0
    return {
        "hour_sin": F.sin(hour * F.lit(2 * 3.141592653589793 / 24)),
        "hour_cos": F.cos(hour * F.lit(2 * 3.141592653589793 / 24)),
        "dow": iso_day_of_week(t).cast("double"),
        "weekend": (iso_day_of_week(t) >= 6).cast("double"),
    }


def duration_training_set(clean: DataFrame, min_s: int = 60, max_s: int = 10_800) -> DataFrame:
    """Cleaned trips usable for the duration model, with features."""
    c = clean.filter(
        F.col("ride_id").isNotNull()
        & F.col("started_at").isNotNull()
        & F.col("trip_duration_seconds").between(min_s, max_s)
        & (F.col("start_station_id") != "Unknown")
        & (F.col("end_station_id") != "Unknown")
    )
    return c.withColumns(
        {
            **_time_features("started_at"),
            "km": F.col("trip_distance_km"),
            "round_trip": (F.col("start_station_id") == F.col("end_station_id")).cast("double"),
            "label": F.col("trip_duration_seconds").cast("double"),
        }
    )


def trip_duration_model(clean: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF, max_iter: int = 40) -> DataFrame:
    """Predicted duration of every usable trip starting at or after ``cutoff``.

    Gradient-boosted trees with absolute loss (the median-oriented loss that
    matches the error measure) over distance, positions, start time, bike
    type and user type.  Returns ``ride_id, predicted_seconds``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    data = duration_training_set(clean)
    train = data.filter(F.col("started_at") < _cut(cutoff))
    score = data.filter(F.col("started_at") >= _cut(cutoff))
    stages = [
        StringIndexer(inputCol="rideable_type", outputCol="bike_ix", handleInvalid="keep"),
        StringIndexer(inputCol="user_type", outputCol="user_ix", handleInvalid="keep"),
        VectorAssembler(
            inputCols=["km", "start_lat", "start_lng", "end_lat", "end_lng", "hour_sin", "hour_cos", "dow", "weekend", "round_trip", "bike_ix", "user_ix"],
            outputCol="features",
            handleInvalid="keep",
        ),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=max_iter, maxDepth=5, seed=11),
    ]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(score).select("ride_id", F.col("prediction").alias("predicted_seconds"))


def rider_features(deduped: DataFrame) -> DataFrame:
    """Trip features of deduplicated raw rides for the rider-kind classifier."""
    slat, slng, elat, elng = [fill_coordinate(F.col(c)) for c in ["start_lat", "start_lng", "end_lat", "end_lng"]]
    d = duration_seconds(F.col("started_at"), F.col("ended_at")).cast("double")
    km = haversine_km(slat, slng, elat, elng)
    return deduped.withColumns(
        {
            **_time_features("started_at"),
            "duration": F.coalesce(d, F.lit(-1.0)),
            "log_duration": F.log1p(F.greatest(F.coalesce(d, F.lit(0.0)), F.lit(0.0))),
            "km": F.when(km < 100, km).otherwise(F.lit(-1.0)),
            "speed": F.when((d > 0) & (km < 100), km / d * 3600.0).otherwise(F.lit(-1.0)),
            "round_trip": F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("double"), F.lit(0.0)),
            "no_end": (F.col("end_station_id").isNull()).cast("double"),
            "label": (F.col("member_casual") == "casual").cast("double"),
        }
    )


def rider_type_classifier(deduped: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF, max_iter: int = 40) -> DataFrame:
    """Probability that a ride is casual, for rides starting at or after ``cutoff``.

    Input: deduplicated raw rides; only rides whose ``member_casual`` is
    exactly ``member`` or ``casual`` take part.  Gradient-boosted trees over
    duration, distance, speed, time of day and week, round trip and bike
    type.  Returns ``ride_id, p_casual``.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    kept = deduped.filter(
        F.col("ride_id").isNotNull() & F.col("started_at").isNotNull() & F.col("member_casual").isin("member", "casual")
    )
    data = rider_features(kept)
    train = data.filter(F.col("started_at") < _cut(cutoff))
    score = data.filter(F.col("started_at") >= _cut(cutoff))
    stages = [
        StringIndexer(inputCol="rideable_type", outputCol="bike_ix", handleInvalid="keep"),
        VectorAssembler(
            inputCols=["duration", "log_duration", "km", "speed", "hour_sin", "hour_cos", "dow", "weekend", "round_trip", "no_end", "bike_ix"],
            outputCol="features",
            handleInvalid="keep",
        ),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=4, seed=13),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("ride_id", vector_to_array("probability")[1].alias("p_casual"))


def hourly_departures(fact: DataFrame) -> DataFrame:
    """Departures per start station and UTC hour (hours with trips only)."""
    f = fact.filter(F.col("start_time_id").isNotNull() & (F.col("start_station_id") != "Unknown"))
    return f.groupBy("start_station_id", F.date_trunc("hour", "start_time_id").alias("hour")).agg(
        F.count(F.lit(1)).alias("departures")
    )


def station_demand_forecast(fact: DataFrame, weather: DataFrame | None = None, horizon_hours: int = 24) -> DataFrame:
    """Forecast departures per station for the ``horizon_hours`` after the history.

    A seasonal profile: for each station, ISO weekday and hour of day, the
    mean departures per such hour over the weeks of history (hours without
    trips count as zero), scaled by the station's recent level (last four
    weeks against its whole history), which is 0 for a station without recent
    trips.  When recorded weather is given, the condition of the latest
    recorded hour scales the forecast by its effect on citywide departures,
    compared with other hours at the same time of day.  Returns
    ``station_id, hour, forecast_departures``.
    """
    # Hourly departures feed the span, the profile and the trend.
    shared_root(fact.sparkSession)
    dep = hourly_departures(fact).checkpoint()
    span = dep.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).first()
    if span["lo"] is None:
        return fact.sparkSession.createDataFrame([], "station_id string, hour timestamp, forecast_departures double")
    lo, hi = span["lo"], span["hi"]
    weeks = max((hi - lo).total_seconds() / (7 * 86400.0), 1.0 / 7)
    recent_from = hi - _dt.timedelta(days=28)
    recent_weeks = max(min(weeks, 4.0), 1.0 / 7)
    profile = dep.groupBy(
        "start_station_id", iso_day_of_week(F.col("hour")).alias("dow"), F.hour("hour").alias("hod")
    ).agg((F.sum("departures") / F.lit(weeks)).alias("mean_dep"))
    level = dep.groupBy("start_station_id").agg(
        (F.sum(F.when(F.col("hour") > F.lit(recent_from), F.col("departures")).otherwise(0)) / F.lit(recent_weeks)).alias("recent"),
        (F.sum("departures") / F.lit(weeks)).alias("overall"),
    ).select("start_station_id", (F.col("recent") / F.col("overall")).alias("trend"))
    factor = 1.0
    if weather is not None:
        factor = _weather_factor(fact, weather)
    future = level.select(
        "start_station_id",
        "trend",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_hours))).alias("step"),
    ).withColumn("hour", F.col("step") * F.expr("INTERVAL 1 HOUR") + F.lit(hi))
    out = future.join(
        profile,
        [future["start_station_id"] == profile["start_station_id"], iso_day_of_week(future["hour"]) == profile["dow"], F.hour(future["hour"]) == profile["hod"]],
        "left",
    )
    return out.select(
        future["start_station_id"].alias("station_id"),
        "hour",
        (F.coalesce("mean_dep", F.lit(0.0)) * F.col("trend") * F.lit(factor)).alias("forecast_departures"),
    )


# Hours without any effect that are added to those of a condition, so that a few hours can't sway the forecast.
_NEUTRAL_HOURS = 24


def _weather_factor(fact: DataFrame, weather: DataFrame) -> float:
    # Citywide departures per hour under the latest recorded condition,
    # relative to the mean of recorded hours at the same time of day.
    # Failed answers say nothing about the weather.
    w = weather.select(F.date_trunc("hour", "time_id").alias("hour"), "weather_condition").filter(F.col("weather_condition") != FALLBACK_CONDITION)
    per_hour = w.groupBy("hour").agg(F.mode("weather_condition", True).alias("cond"))
    dep = fact.filter(F.col("start_time_id").isNotNull()).groupBy(F.date_trunc("hour", "start_time_id").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    like = Window.partitionBy(F.hour("hour"))
    rated = per_hour.join(dep, "hour").select("hour", "cond", (F.col("n") / F.avg("n").over(like)).alias("change"))
    per_condition = rated.groupBy("cond").agg(F.max("hour").alias("last"), F.sum("change").alias("sum"), F.count(F.lit(1)).alias("n"))
    latest = per_condition.orderBy(F.desc("last")).first()
    if latest is None:
        return 1.0
    return (latest["sum"] + _NEUTRAL_HOURS) / (latest["n"] + _NEUTRAL_HOURS)
