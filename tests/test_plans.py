"""Physical plans: no Python in the cleaning path, pruned scans, clustered files."""

import glob

import pyarrow.parquet as pq

from velostar import jobs
from velostar.plans.star_transform import clustered_fact_write


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_runs_without_python(spark, data_root):
    plan = _plan(jobs.clean_trips(spark, f"{data_root}/sf0.01"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.late_row_report(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<started_at:timestamp,file_name:string>" in plan


def test_clustered_files_do_not_overlap(spark, data_root, scratch):
    fact = jobs.trips_fact(spark, f"{data_root}/sf0.01")
    back = clustered_fact_write(fact, f"{scratch}/fact", trips_per_file=fact.count() // 4 + 1)
    assert back.count() == fact.count()
    assert len(glob.glob(f"{scratch}/fact/*.parquet")) == 4
    ranges = []
    for path in sorted(glob.glob(f"{scratch}/fact/*.parquet")):
        col = pq.read_table(path, columns=["start_time_id"]).column(0).to_pylist()
        if not col:
            continue
        present = [v for v in col if v is not None]
        assert present == sorted(present)
        if present:
            ranges.append((present[0], present[-1]))
        assert pq.read_schema(path).field("start_time_id").type.unit == "us"
    ranges.sort()
    for (_, hi), (lo, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_foreign_key_audit_reads_the_fact_once_per_key_type(spark, data_root):
    plan = _plan(jobs.foreign_key_audit(spark, f"{data_root}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    ids = ["start_station_id", "end_station_id", "user_id", "bike_id"]
    instants = ["start_time_id", "end_time_id"]
    # All id keys come from one fact scan and both instant keys from another.
    assert sum(all(f"{c}#" in line for c in ids) for line in scans) == 1
    assert sum(all(f"{c}#" in line for c in instants) for line in scans) == 1
    assert sum("start_station_id#" in line for line in scans) == 1
