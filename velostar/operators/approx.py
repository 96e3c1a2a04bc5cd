"""Approximate aggregates and sampling with bounded error or fixed seeds.

* Distinct stations per day use HyperLogLog++ (``approx_count_distinct``).
* Duration percentiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), mergeable across tasks.
* Heavy hitters use Spark's mergeable sketch of frequent items
  (``approx_top_k``).
* The stratified sample keeps a row when a seeded hash of its key falls
  under its stratum's fraction, so it is repeatable whatever the
  partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active_stations_per_day(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct start stations and exact trips per UTC day."""
    f = fact.filter(F.col("start_time_id").isNotNull())
    return f.groupBy(F.to_date("start_time_id").alias("day")).agg(
        F.approx_count_distinct("start_station_id", rsd).alias("active_stations"),
        F.count(F.lit(1)).alias("trips"),
    )


# Percentiles reported by the duration summary.
DURATION_QUANTILES = [0.5, 0.9, 0.99]


def duration_quantiles(fact: DataFrame, qs: list[float] = DURATION_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate duration percentiles per user type, NULLs excluded.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    f = fact.filter(F.col("trip_duration_seconds").isNotNull())
    agg = f.groupBy("user_type").agg(
        F.percentile_approx("trip_duration_seconds", qs, accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("d"))
    return agg.select("user_type", F.explode(pairs).alias("p"), "n").select(
        "user_type",
        F.col("p.q").alias("q"),
        F.col("p.d").cast("int").alias("duration_seconds"),
        "n",
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with estimates.

    One pass over the data: every task keeps a sketch of at most ``tracked``
    frequent values, and the merged sketch gives the most frequent ones.
    Estimates are never below the true count and exceed it by at most
    ``4 / tracked`` of all rows, so every value at ``share`` or more is
    there.
    """
    # No more than 1 / share values can reach it; estimates can add a few.
    top = F.call_function("approx_top_k", F.col(column), F.lit(math.ceil(2 / share)), F.lit(tracked))
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("n")).select("n", F.explode("top").alias("hit"))
    hits = found.filter(F.col("hit.count") >= F.col("n") * share)
    return hits.select(F.col("hit.item").alias(column), F.col("hit.count").cast("long").alias("estimated_trips"))


def stratified_sample(df: DataFrame, stratum: str, fractions: Mapping[str, float], key: str, seed: int) -> DataFrame:
    """Rows kept independently with their stratum's fraction, repeatably.

    A row is kept when a seeded 64-bit hash of ``key``, mapped to [0, 1), is
    below the fraction; the same seed and input give the same rows whatever
    the partitioning.  Strata not in ``fractions`` are not sampled.
    """
    frac = F.lit(None).cast("double")
    for value, f in fractions.items():
        frac = F.when(F.col(stratum) == value, F.lit(float(f))).otherwise(frac)
    u = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.filter(u < frac)
