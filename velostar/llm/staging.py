"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.session import run_folder

# Largest side, in rows of a few numbers each, that is sent whole to every task.
BROADCAST_MAX_ROWS = 1_000_000


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    The work behind it isn't repeated by later branches, a lost executor
    costs no more than the step that was running, and the plan stays short.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A written table, marked for broadcast if it has at most ``max_rows`` rows; else it is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
