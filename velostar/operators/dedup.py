"""Keeping one row per key with a repeatable choice among copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.schemas import SURVIVOR_ORDER, TRIP_COLUMNS


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ascending with NULLs last.

    Written as ``row_number() = 1`` over a window partitioned by the keys.
    Spark plans it with a partial ``WindowGroupLimit`` before the shuffle:
    each task sorts its own rows and keeps only its best row per key, so a
    key holding a large share of all rows (the NULL key, for instance)
    leaves every task as a single row instead of moving whole.  Strings
    compare by code point and NaN sorts above every number.  All NULL keys
    form one group.  The output keeps ``keys``, ``order`` and ``carry``
    columns; rows equal in every order column are interchangeable.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    ranked = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    extra = [c for c in carry if c not in order and c not in keys]
    return ranked.select(*keys, *[c for c in order if c not in keys], *extra)


def dedup_rides(raw: DataFrame, order: Sequence[str] = SURVIVOR_ORDER) -> DataFrame:
    """Exactly one raw row per ``ride_id``, the 13 trip columns unchanged.

    The survivor is the first copy by ``started_at``, ``ended_at`` and the
    other trip columns in file order, each ascending with NULLs last.  The
    result does not depend on row order or partitioning, and applying it
    twice gives the same rows.  All rows without a ride id form one group.
    """
    out = first_by_order(raw, ["ride_id"], order)
    return out.select(*TRIP_COLUMNS)


DEDUP_SQL_TEMPLATE = """
SELECT {cols} FROM (
  SELECT {cols}, row_number() OVER (PARTITION BY ride_id ORDER BY {order}) AS _rn
  FROM ride_log
) WHERE _rn = 1
"""

# Reference SQL (DuckDB) of the ride dedup over the ``ride_log`` table.
RIDE_DEDUP_SQL = DEDUP_SQL_TEMPLATE.format(
    cols=", ".join(TRIP_COLUMNS),
    order=", ".join(f"{c} ASC NULLS LAST" for c in SURVIVOR_ORDER),
)
