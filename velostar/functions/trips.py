"""Row-wise trip expressions: rider kind recode and missing-value fill."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recode_user_type(member_casual: Column, member: str = "member") -> Column:
    """``Subscriber`` for exactly ``member`` (case and spaces matter), else ``Customer``."""
    return F.when(member_casual == F.lit(member), F.lit("Subscriber")).otherwise(F.lit("Customer"))


def fill_coordinate(c: Column, default: float = 0.0) -> Column:
    """A coordinate with NULL and NaN replaced by ``default``."""
    return F.when(c.isNull() | F.isnan(c), F.lit(default)).otherwise(c)
