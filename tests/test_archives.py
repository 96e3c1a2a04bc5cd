"""Archive expansion, landing, CSV line parsing and validation."""

import csv
import io
import zipfile

from pyspark.sql import functions as F

from tests.fixtures import golden_zip
from velostar import jobs
from velostar.operators.quality import line_violations
from velostar.plans import ingest
from velostar.sources.archives import expand_archives, select_months
from velostar.sources.csv_trips import parse_trip_lines
from velostar.sources.tables import read_table


def _archives(spark, entries):
    return spark.createDataFrame(entries, "file_name string, year_month string, content binary")


def test_two_members_lose_no_row(spark):
    lines = expand_archives(_archives(spark, [("202401-zone00-tripdata.zip", "202401", bytearray(golden_zip()))]))
    rows = lines.collect()
    assert len(rows) == 9
    assert all(not r["line"].startswith("ride_id") for r in rows)
    assert {r["member"] for r in rows} == {"202401-tripdata_1.csv", "202401-tripdata_2.csv"}
    assert all(not r["line"].endswith("\r") for r in rows)
    assert sorted(r["line_no"] for r in rows if r["member"].endswith("_1.csv")) == [2, 3, 4, 5]


def test_missing_month_yields_nothing(spark, scratch):
    arch = _archives(spark, [("202401-zone00-tripdata.zip", "202401", bytearray(golden_zip()))])
    out = ingest.archive_month_ingest(arch, f"{scratch}/raw", ["202402"])
    assert out.count() == 0


def _brute_force_lines(archives):
    out = []
    for r in archives.collect():
        with zipfile.ZipFile(io.BytesIO(r["content"])) as zf:
            for info in zf.infolist():
                if info.is_dir() or not info.filename.endswith(".csv"):
                    continue
                text = zf.read(info).decode("utf-8", errors="replace")
                for no, line in enumerate(text.split("\n"), start=1):
                    line = line.rstrip("\r")
                    if no > 1 and line != "":
                        out.append((r["year_month"], r["file_name"], info.filename, no, line))
    return sorted(out)


def test_expansion_matches_brute_force(spark, data_root):
    arch = read_table(spark, f"{data_root}/sf0.001", "trip_archives")
    got = sorted(tuple(r) for r in expand_archives(arch).collect())
    assert got == _brute_force_lines(arch)


def test_relanding_a_month_replaces_only_it(spark, data_root, scratch):
    arch = read_table(spark, f"{data_root}/sf0.001", "trip_archives")
    months = sorted(r[0] for r in arch.select("year_month").distinct().collect())
    root = f"{scratch}/raw"
    all_lines = ingest.archive_month_ingest(arch, root).count()
    ingest.archive_month_ingest(arch, root, [months[0]])
    assert ingest.read_landed(spark, root).count() == all_lines
    one = select_months(arch, [months[0]])
    assert ingest.read_landed(spark, root, [months[0]]).count() == expand_archives(one).count()


def _brute_force_parse(line):
    cells = next(csv.reader([line]))
    return cells


def test_parse_and_validate_lines_against_python_csv(spark, data_root):
    arch = read_table(spark, f"{data_root}/sf0.001", "trip_archives")
    lines = expand_archives(arch)
    parsed = parse_trip_lines(lines, keep=("file_name", "member", "line_no", "line")).collect()
    checked = {(r["file_name"], r["member"], r["line_no"]): r for r in line_violations(lines).collect()}
    for r in parsed:
        cells = _brute_force_parse(r["line"])
        want_id = cells[0] if cells and cells[0] != "" else None
        assert r["ride_id"] == want_id
        if len(cells) >= 6:
            assert r["start_station_id"] == (cells[5] or None)
        c = checked[(r["file_name"], r["member"], r["line_no"])]
        if len(cells) != 13:
            assert c["reason"] == "cell_count" and c["column_name"] is None
        elif c["reason"] == "bad_value":
            assert c["column_name"] in {"started_at", "ended_at", "start_lat", "start_lng", "end_lat", "end_lng"}


def test_bad_values_named_in_order(spark):
    good = "a,classic_bike,2024-01-05 08:00:00,2024-01-05 08:10:00,A,1.10,B,2.10,40.7,-73.9,40.8,-73.8,member"
    rows = [
        (1, good),
        (2, good.replace("2024-01-05 08:00:00", "not-a-time", 1)),
        (3, good.replace("40.7", "x")),
        (4, good + ",extra"),
        (5, '"a,b",classic_bike,,,,,,,,,,,member'),
    ]
    df = spark.createDataFrame(rows, "line_no int, line string")
    got = {r["line_no"]: (r["reason"], r["column_name"]) for r in line_violations(df).collect()}
    assert got == {1: (None, None), 2: ("bad_value", "started_at"), 3: ("bad_value", "start_lat"), 4: ("cell_count", None), 5: (None, None)}
    parsed = parse_trip_lines(df.filter(F.col("line_no") == 5)).first()
    assert parsed["ride_id"] == "a,b" and parsed["started_at"] is None


def test_number_letters_are_no_numbers_and_long_fractions_are_times(spark):
    line = "a,classic_bike,2024-01-05 08:00:00.1234567,2024-01-05 08:10:00.5,A,1.10,B,2.10,40.7d,1f,4e1,-73.8,member"
    df = spark.createDataFrame([(1, line)], "line_no int, line string")
    assert line_violations(df).first()["column_name"] == "start_lat"
    row = parse_trip_lines(df).first()
    assert (row["start_lat"], row["start_lng"], row["end_lat"], row["end_lng"]) == (None, None, 40.0, -73.8)
    assert (row["started_at"].microsecond, row["ended_at"].microsecond) == (123456, 500000)


def test_each_line_is_split_once(spark):
    df = spark.createDataFrame([(1, "a")], "line_no int, line string")
    plan = line_violations(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_lines_are_written_by_outcome(spark, data_root):
    tables = f"{data_root}/sf0.01"
    broken = jobs.csv_line_validation(spark, tables)
    folder = broken.inputFiles()[0].split("/outcome=")[0]
    written = spark.read.parquet(folder)
    assert broken.count() == written.filter("reason is not null").count() > 0
    assert written.groupBy("outcome").agg(F.count_if(F.col("reason").isNull()).alias("n")).filter("outcome = 'quarantine'").first()["n"] == 0
    assert written.count() == expand_archives(read_table(spark, tables, "trip_archives")).count()


def test_month_whose_archive_is_gone_has_no_lines(spark, scratch):
    archives = spark.createDataFrame([("202401-zone01-tripdata.zip", "202401", golden_zip())], "file_name string, year_month string, content binary")
    landed = ingest.archive_month_ingest(archives, f"{scratch}/raw", ["202401"])
    assert landed.count() == 9 and landed.schema["year_month"].dataType.simpleString() == "string"
    assert ingest.archive_month_ingest(archives.limit(0), f"{scratch}/raw", ["202401"]).count() == 0
