"""Weather observations by clock hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_weather(observations: DataFrame) -> DataFrame:
    """Per hour with an observation: ``hour, temperature_c, precipitation_mm, wet``.

    The temperature is the latest known one of the hour (equal times: greatest
    ``obs_id``), the precipitation the sum of the known amounts, and ``wet``
    whether any of them is above 0; NaN is unknown, and a measure is NULL if no
    observation of the hour knows it.
    """
    warmth, rain = (F.when(~F.isnan(c), F.col(c)) for c in ("temperature_c", "precipitation_mm"))
    latest = F.when(warmth.isNotNull(), F.struct("observed_at", "obs_id", warmth.alias("value")))
    return observations.groupBy(F.date_trunc("hour", "observed_at").alias("hour")).agg(
        F.max(latest)["value"].alias("temperature_c"), F.sum(rain).alias("precipitation_mm"), (F.max(rain) > 0).alias("wet")
    )
