"""Typed readers for the raw inputs of the analysis."""

from dockflow.sources.rides import (
    RIDE_COLUMNS,
    read_table,
    history_rides,
    current_rides,
    latest_delivery,
    type_current_deliveries,
)
from dockflow.sources.zones import zone_polygons
from dockflow.sources.tariff import tariff_table, DEFAULT_TARIFF
from dockflow.sources.csv_lines import parse_csv_lines, csv_rides, csv_quarantine

__all__ = [
    "RIDE_COLUMNS",
    "read_table",
    "history_rides",
    "current_rides",
    "latest_delivery",
    "type_current_deliveries",
    "zone_polygons",
    "tariff_table",
    "DEFAULT_TARIFF",
    "parse_csv_lines",
    "csv_rides",
    "csv_quarantine",
]
