"""Readers: recorded tables, trip CSV files and lines, monthly ZIP archives."""

from velostar.sources.archives import expand_archives, read_archive_files, select_months
from velostar.sources.csv_trips import parse_trip_lines, read_trip_csv
from velostar.sources.tables import read_table

__all__ = [
    "expand_archives",
    "parse_trip_lines",
    "read_archive_files",
    "read_table",
    "read_trip_csv",
    "select_months",
]
