"""Column expressions used by the operators; all run inside the JVM."""

from dockflow.functions.geo import haversine_m, RIDE_EARTH_RADIUS_M, NEIGHBOUR_EARTH_RADIUS_M
from dockflow.functions.times import (
    parse_history_time,
    parse_current_time,
    parse_any_ride_time,
    ride_hour,
    ride_weekday,
    ride_is_weekend,
    minutes_between,
)
from dockflow.functions.text import short_label, wrap_words, dollar_text, text_or_null
from dockflow.functions.normal import normal_quantile, normal_density

__all__ = [
    "haversine_m",
    "RIDE_EARTH_RADIUS_M",
    "NEIGHBOUR_EARTH_RADIUS_M",
    "parse_history_time",
    "parse_current_time",
    "parse_any_ride_time",
    "ride_hour",
    "ride_weekday",
    "ride_is_weekend",
    "minutes_between",
    "short_label",
    "wrap_words",
    "dollar_text",
    "text_or_null",
    "normal_quantile",
    "normal_density",
]
