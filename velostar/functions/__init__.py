"""Column expressions used across the jobs; all run inside Spark's codegen."""

from velostar.functions.geo import haversine_km
from velostar.functions.time import (
    calendar_parts,
    duration_seconds,
    is_weekend,
    iso_day_of_week,
    month_key,
    parse_date,
)
from velostar.functions.trips import fill_coordinate, recode_user_type
from velostar.functions.weather import parse_weather

__all__ = [
    "calendar_parts",
    "duration_seconds",
    "fill_coordinate",
    "haversine_km",
    "is_weekend",
    "iso_day_of_week",
    "month_key",
    "parse_date",
    "parse_weather",
    "recode_user_type",
]
