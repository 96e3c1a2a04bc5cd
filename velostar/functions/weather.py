"""Parsing of weather provider answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velostar.schemas import WEATHER_BODY_SCHEMA

# Kelvin of 0 °C.
KELVIN_OFFSET = 273.15
# Values given to an answer that failed or could not be read.
FALLBACK_CONDITION = "Unknown"


def parse_weather(status: Column, body: Column) -> Column:
    """Struct ``(ok, temperature_c, precipitation_mm, weather_condition)``.

    An answer is usable when its status is 200 and its body is a JSON object
    with a numeric ``main.temp``.  Then the temperature is converted from
    kelvin, precipitation is ``rain.1h`` or 0.0, and the condition is the
    ``main`` of the first ``weather`` entry (NULL when there is none).  Any
    other answer yields ``(false, 0.0, 0.0, 'Unknown')``.
    """
    # The parser stops at the end of the first value.  Inside a larger object,
    # text after the answer breaks the JSON, and ``whole`` is missing.
    wrapped = F.concat(F.lit('{"answer":'), body, F.lit(',"whole":true}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(wrapped, f"answer struct<{WEATHER_BODY_SCHEMA}>, whole boolean", strict)
    j = parsed["answer"]
    temp = j["main"]["temp"]
    ok = F.coalesce((status == 200) & parsed["whole"] & (F.abs(temp) < float("inf")), F.lit(False))
    first = F.get(j["weather"], 0)
    return F.struct(
        ok.alias("ok"),
        F.when(ok, temp - F.lit(KELVIN_OFFSET)).otherwise(F.lit(0.0)).alias("temperature_c"),
        F.when(ok, F.coalesce(j["rain"]["1h"], F.lit(0.0))).otherwise(F.lit(0.0)).alias("precipitation_mm"),
        F.when(ok, first["main"]).otherwise(F.lit(FALLBACK_CONDITION)).alias("weather_condition"),
    )
