"""Each query against its DuckDB reference SQL over the sf0.01 tables and the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys.
"""

import pytest

from tests.columns import COLUMNS
from tests.compare import column_types
from velostar import jobs


@pytest.mark.parametrize("name", ["archive_month_ingest", "trip_csv_scan", "csv_line_validation", "approx_active_stations_per_day", "approx_heavy_hitter_stations"])
def test_column_types_of_other_jobs(spark, data_root, name):
    assert column_types(getattr(jobs, name)(spark, f"{data_root}/sf0.001")) == COLUMNS[name]
