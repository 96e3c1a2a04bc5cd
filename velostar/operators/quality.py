"""Data-quality reports: key audits, schema rules and raw-data profiles.

Counts are computed with grouped aggregates that combine inside each task
before shuffling; per-column reports aggregate first and reshape the small
result afterwards, so the raw rows are read once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.operators.columns import roles
from velostar.schemas import FOREIGN_KEYS, PRIMARY_KEYS, RIDE_LOG_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """``null_keys`` and ``duplicate_keys`` (distinct non-NULL values held by several rows)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("n") > 1)).cast("long").alias("duplicate_keys"),
    )


def star_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL and repeated primary keys of each star table, one row per table."""
    parts = [
        key_counts(tables[t], k).select(F.lit(t).alias("table_name"), "null_keys", "duplicate_keys")
        for t, k in PRIMARY_KEYS.items()
    ]
    return _union(parts)


def orphan_count(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent key (repeats count).

    The child is first reduced to (value, rows) and the parent to distinct
    keys, so the anti join moves one row per distinct value: a value held by
    a third of all rows costs no more than any other.
    """
    values = child.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    missing = values.join(keys, "_v", "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphans"))


def foreign_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan counts for the seven declared foreign keys.

    Keys are audited together per key type (ids and instants): each child
    table is read once, its key columns turned into ``(table, column,
    parent, value)`` rows and reduced to one row per distinct value before
    the shuffle, and one anti join against the distinct keys of all parents
    of that type finds the orphans.  Two such passes replace seven separate
    scans, aggregations and joins; a value held by a third of all rows still
    moves as one row.
    """
    by_type: dict[str, list[tuple[str, str, str, str]]] = {}
    for ct, cc, pt, pk in FOREIGN_KEYS:
        by_type.setdefault(tables[ct].schema[cc].dataType.simpleString(), []).append((ct, cc, pt, pk))
    found = []
    for fks in by_type.values():
        values = []
        for ct in dict.fromkeys(ct for ct, _, _, _ in fks):
            cols = [
                F.struct(F.lit(ct).alias("table_name"), F.lit(cc).alias("column_name"), F.lit(pt).alias("parent"), F.col(cc).alias("value"))
                for c, cc, pt, _ in fks
                if c == ct
            ]
            values.append(tables[ct].select(F.explode(F.array(*cols)).alias("k")).select("k.*"))
        counts = _union(values).filter(F.col("value").isNotNull()).groupBy("table_name", "column_name", "parent", "value").agg(
            F.count(F.lit(1)).alias("_n")
        )
        keys = _union(
            [tables[pt].select(F.lit(pt).alias("parent"), F.col(pk).alias("value")) for pt, pk in dict.fromkeys((pt, pk) for _, _, pt, pk in fks)]
        ).filter(F.col("value").isNotNull()).distinct()
        missing = counts.join(keys, ["parent", "value"], "left_anti")
        found.append(missing.groupBy("table_name", "column_name").agg(F.sum("_n").alias("_orphans")))
    spark = next(iter(tables.values())).sparkSession
    declared = spark.createDataFrame([(ct, cc) for ct, cc, _, _ in FOREIGN_KEYS], "table_name string, column_name string")
    # At most one row per declared key, so the side is as small as the key list.
    counted = F.broadcast(_union(found))
    return declared.join(counted, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("_orphans", F.lit(0)).cast("long").alias("orphans")
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows (NULLs equal each other)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("n"))


def warehouse_key_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Audit of loaded warehouse tables: ``check, table_name, column_name, n``."""
    rows = []
    for table, df, key in [("loaded_trips", trips, "trip_id"), ("loaded_stations", stations, "station_id")]:
        kc = key_counts(df, key)
        # Both key checks come out of the one aggregate.
        checks = kc.select(
            F.explode(
                F.array(
                    F.struct(F.lit("null_key").alias("check"), F.col("null_keys").alias("n")),
                    F.struct(F.lit("duplicate_key").alias("check"), F.col("duplicate_keys").alias("n")),
                )
            ).alias("c")
        )
        rows.append(checks.select("c.check", F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "c.n"))
        rows.append(repeated_rows(df).select(F.lit("repeated_row").alias("check"), F.lit(table).alias("table_name"), F.lit(None).cast("string").alias("column_name"), "n"))
    for col in ["start_station_id", "end_station_id"]:
        rows.append(
            orphan_count(trips, col, stations, "station_id").select(
                F.lit("orphan").alias("check"), F.lit("loaded_trips").alias("table_name"), F.lit(col).alias("column_name"), F.col("orphans").alias("n")
            )
        )
    return _union(rows)


def _round4(c: F.Column) -> F.Column:
    # Round the binary value at 4 decimals (scale, round half away from
    # zero, unscale), so -73.93475, stored just above its decimal text,
    # rounds to -73.9347.
    return F.round(c * F.lit(1e4)) / F.lit(1e4)


def station_conflict_report(raw: DataFrame) -> DataFrame:
    """Station ids that raw trips show with more than one name or position.

    Start and end roles both count.  Names compare trimmed and case-folded,
    positions rounded to 4 decimals (NULL and NaN positions ignored).
    ``n_rows`` counts rows using the id in either role, a row using it in
    both once: the end role of such a row carries weight 0.
    """

    def role(prefix: str, weight: F.Column) -> dict[str, F.Column]:
        lat, lng = F.col(f"{prefix}_lat"), F.col(f"{prefix}_lng")
        valid = lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
        return {
            "station_id": F.col(f"{prefix}_station_id"),
            "name": F.lower(F.trim(F.col(f"{prefix}_station_name"))),
            "pos": F.when(valid, F.struct(_round4(lat).alias("lat"), _round4(lng).alias("lng"))),
            "w": weight,
        }

    same = F.coalesce(F.col("start_station_id") == F.col("end_station_id"), F.lit(False))
    both = roles(raw, [role("start", F.lit(1)), role("end", F.when(same, 0).otherwise(1))])
    both = both.filter(F.col("station_id").isNotNull())
    # Pre-aggregate to distinct (id, name, position) before counting distincts.
    per = both.groupBy("station_id", "name", "pos").agg(F.sum("w").alias("w"))
    out = per.groupBy("station_id").agg(
        F.count_distinct("name").alias("n_names"),
        F.count_distinct("pos").alias("n_positions"),
        F.sum("w").cast("long").alias("n_rows"),
    )
    return out.filter((F.col("n_names") >= 2) | (F.col("n_positions") >= 2))


def duplicate_ride_report(raw: DataFrame) -> DataFrame:
    """Ride ids with several raw rows: copies, versions, files, conflict flag.

    Rides are counted by id first, so only rows of repeated ids are compared.
    They are reduced to distinct (ride, file, version) with counts, so the
    distinct counts per ride work on a few rows per ride.
    """
    version = F.struct(*[F.col(c) for c in TRIP_COLUMNS if c != "ride_id"])
    r = raw.filter(F.col("ride_id").isNotNull())
    repeated = r.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    per = r.join(repeated, "ride_id", "left_semi").groupBy("ride_id", "file_name", version.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    out = per.groupBy("ride_id").agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.count_distinct("v").alias("n_versions"),
        F.count_distinct("file_name").alias("n_files"),
    )
    return out.filter(F.col("n_rows") >= 2).withColumn("conflicting", F.col("n_versions") > 1)


def late_row_report(raw: DataFrame) -> DataFrame:
    """Per file: rows, rides started before or after the file's month, and rows with no start."""
    file_month = F.substring("file_name", 1, 6)
    month = F.date_format("started_at", "yyyyMM")
    return raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(month < file_month).cast("long").alias("early_rows"),
        F.count_if(month > file_month).cast("long").alias("late_rows"),
        F.count_if(F.col("started_at").isNull()).cast("long").alias("no_start"),
    )


def raw_null_profile(raw: DataFrame) -> DataFrame:
    """Per file and trip column: rows, NULLs, blank strings and NaN doubles."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in TRIP_SCHEMA.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c, F.lit(" \t\n\r\f\u000b")) == "").alias(f"{f.name}__blanks"))
        else:
            aggs.append(F.lit(0).alias(f"{f.name}__blanks"))
        if isinstance(f.dataType, T.DoubleType):
            aggs.append(F.count_if(F.isnan(c)).alias(f"{f.name}__nans"))
        else:
            aggs.append(F.lit(0).alias(f"{f.name}__nans"))
    per_file = raw.groupBy("file_name").agg(*aggs)
    long = per_file.select(
        "file_name",
        "rows",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"{c}__nulls").cast("long").alias("nulls"),
                        F.col(f"{c}__blanks").cast("long").alias("blanks"),
                        F.col(f"{c}__nans").cast("long").alias("nans"),
                    )
                    for c in TRIP_COLUMNS
                ]
            )
        ).alias("p"),
    )
    return long.select("file_name", "p.column_name", "rows", "p.nulls", "p.blanks", "p.nans")


# Declared string lengths of the raw trip columns.
RAW_MAX_LENGTH = {c: 255 for c in TRIP_COLUMNS if TRIP_SCHEMA[c].dataType == T.StringType()}
RAW_MAX_LENGTH.update({"member_casual": 50, "rideable_type": 50})
# Values a raw trip may hold in its coded columns.
RAW_ALLOWED_VALUES = {
    "member_casual": ["member", "casual"],
    "rideable_type": ["classic_bike", "electric_bike", "docked_bike"],
}
RAW_REQUIRED = ["ride_id", "started_at"]
RAW_FINITE = ["start_lat", "start_lng", "end_lat", "end_lng"]


class SchemaMismatch(ValueError):
    """A table's column names, order or types differ from its contract."""


def check_schema(df: DataFrame, expected: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless names, order and types match ``expected``."""
    got = [(f.name, f.dataType) for f in df.schema.fields]
    want = [(f.name, f.dataType) for f in expected.fields]
    if got != want:
        raise SchemaMismatch(f"expected {[(n, t.simpleString()) for n, t in want]}, got {[(n, t.simpleString()) for n, t in got]}")


def raw_schema_validation(raw: DataFrame) -> DataFrame:
    """Violations per (column, rule) over all raw rows, zeros included.

    Rules: ``not_null`` (ride id, start), ``max_length`` (characters),
    ``allowed_values`` (rider kind, bike type; NULL not counted) and
    ``finite`` (coordinates; NaN counts, NULL not).  Fails first with
    ``SchemaMismatch`` when the table does not have the trip schema plus
    ``file_name``.
    """
    check_schema(raw, RIDE_LOG_SCHEMA)
    rules: list[tuple[str, str, F.Column]] = []
    for c in RAW_REQUIRED:
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, n in RAW_MAX_LENGTH.items():
        rules.append((c, "max_length", F.char_length(c) > n))
    for c, values in RAW_ALLOWED_VALUES.items():
        rules.append((c, "allowed_values", F.col(c).isNotNull() & ~F.col(c).isin(values)))
    for c in RAW_FINITE:
        rules.append((c, "finite", F.isnan(c) | (F.abs(F.col(c)) == float("inf"))))
    counts = raw.agg(*[F.count_if(cond).cast("long").alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"r{i}").alias("violations"))
                    for i, (c, rule, _) in enumerate(rules)
                ]
            )
        ).alias("v")
    ).select("v.column_name", "v.rule", "v.violations")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_KEY_AUDIT_PART = """
SELECT '{t}' AS table_name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys
FROM (SELECT {k} AS k, count(*) AS n FROM ({sql}) x GROUP BY 1) g
"""

_ORPHAN_PART = """
SELECT '{ct}' AS table_name, '{cc}' AS column_name, CAST(count(*) AS BIGINT) AS orphans
FROM ({child}) c WHERE c.{cc} IS NOT NULL AND c.{cc} NOT IN (SELECT {pk} FROM ({parent}) p WHERE {pk} IS NOT NULL)
"""


def star_key_audit_sql(tables_sql: Mapping[str, str]) -> str:
    """DuckDB SQL of the primary-key audit over the given table queries."""
    return " UNION ALL ".join(_KEY_AUDIT_PART.format(t=t, k=k, sql=tables_sql[t]) for t, k in PRIMARY_KEYS.items())


def foreign_key_audit_sql(tables_sql: Mapping[str, str]) -> str:
    """DuckDB SQL of the foreign-key audit over the given table queries."""
    return " UNION ALL ".join(
        _ORPHAN_PART.format(ct=ct, cc=cc, pk=pk, child=tables_sql[ct], parent=tables_sql[pt]) for ct, cc, pt, pk in FOREIGN_KEYS
    )


_WH_PARTS = []
for _t, _k in [("loaded_trips", "trip_id"), ("loaded_stations", "station_id")]:
    _WH_PARTS.append(
        f"SELECT 'null_key' AS \"check\", '{_t}' AS table_name, '{_k}' AS column_name, CAST(count(*) FILTER (WHERE {_k} IS NULL) AS BIGINT) AS n FROM {_t}"
    )
    _WH_PARTS.append(
        f"SELECT 'duplicate_key', '{_t}', '{_k}', CAST(count(*) AS BIGINT) FROM (SELECT {_k} FROM {_t} WHERE {_k} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d"
    )
    _WH_PARTS.append(
        f"SELECT 'repeated_row', '{_t}', CAST(NULL AS VARCHAR), CAST((SELECT count(*) FROM {_t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {_t}) d) AS BIGINT)"
    )
for _c in ["start_station_id", "end_station_id"]:
    _WH_PARTS.append(
        f"SELECT 'orphan', 'loaded_trips', '{_c}', CAST(count(*) AS BIGINT) FROM loaded_trips WHERE {_c} IS NOT NULL AND {_c} NOT IN (SELECT station_id FROM loaded_stations WHERE station_id IS NOT NULL)"
    )
# Reference SQL (DuckDB) of the warehouse audit.
WAREHOUSE_KEY_AUDIT_SQL = " UNION ALL ".join(_WH_PARTS)

# Reference SQL (DuckDB) of the station conflict report.
STATION_CONFLICT_REPORT_SQL = """
WITH r AS (
  SELECT start_station_id AS station_id, lower(trim(start_station_name)) AS name,
    CASE WHEN start_lat IS NOT NULL AND start_lng IS NOT NULL AND NOT isnan(start_lat) AND NOT isnan(start_lng)
      THEN round(start_lat, 4) || ',' || round(start_lng, 4) END AS pos, 1 AS w FROM ride_log
  UNION ALL
  SELECT end_station_id, lower(trim(end_station_name)),
    CASE WHEN end_lat IS NOT NULL AND end_lng IS NOT NULL AND NOT isnan(end_lat) AND NOT isnan(end_lng)
      THEN round(end_lat, 4) || ',' || round(end_lng, 4) END,
    CASE WHEN coalesce(start_station_id = end_station_id, false) THEN 0 ELSE 1 END FROM ride_log
)
SELECT station_id, count(DISTINCT name) AS n_names, count(DISTINCT pos) AS n_positions, CAST(sum(w) AS BIGINT) AS n_rows
FROM r WHERE station_id IS NOT NULL GROUP BY 1
HAVING count(DISTINCT name) >= 2 OR count(DISTINCT pos) >= 2
"""

# Reference SQL (DuckDB) of the duplicate ride report.
DUPLICATE_RIDE_REPORT_SQL = f"""
SELECT ride_id, count(*) AS n_rows,
  count(DISTINCT ({', '.join(c for c in TRIP_COLUMNS if c != 'ride_id')})) AS n_versions,
  count(DISTINCT file_name) AS n_files,
  count(DISTINCT ({', '.join(c for c in TRIP_COLUMNS if c != 'ride_id')})) > 1 AS conflicting
FROM ride_log WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) of the late row report.
LATE_ROW_REPORT_SQL = """
SELECT file_name, count(*) AS rows,
  CAST(count(*) FILTER (WHERE strftime(started_at AT TIME ZONE 'UTC', '%Y%m') < left(file_name, 6)) AS BIGINT) AS early_rows,
  CAST(count(*) FILTER (WHERE strftime(started_at AT TIME ZONE 'UTC', '%Y%m') > left(file_name, 6)) AS BIGINT) AS late_rows,
  CAST(count(*) FILTER (WHERE started_at IS NULL) AS BIGINT) AS no_start
FROM ride_log GROUP BY 1
"""


def _null_profile_part(c: str) -> str:
    kind = TRIP_SCHEMA[c].dataType
    blanks = f"count(*) FILTER (WHERE trim({c}, ' \t\n\r\f' || chr(11)) = '')" if isinstance(kind, T.StringType) else "0"
    nans = f"count(*) FILTER (WHERE isnan({c}))" if isinstance(kind, T.DoubleType) else "0"
    return (
        f"SELECT file_name, '{c}' AS column_name, count(*) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
        f"CAST({blanks} AS BIGINT) AS blanks, CAST({nans} AS BIGINT) AS nans FROM ride_log GROUP BY file_name"
    )


# Reference SQL (DuckDB) of the per-file null profile.
RAW_NULL_PROFILE_SQL = " UNION ALL ".join(_null_profile_part(c) for c in TRIP_COLUMNS)


def _validation_parts() -> list[str]:
    parts = []
    for c in RAW_REQUIRED:
        parts.append(f"SELECT '{c}' AS column_name, 'not_null' AS rule, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM ride_log")
    for c, n in RAW_MAX_LENGTH.items():
        parts.append(f"SELECT '{c}', 'max_length', CAST(count(*) FILTER (WHERE length({c}) > {n}) AS BIGINT) FROM ride_log")
    for c, values in RAW_ALLOWED_VALUES.items():
        vs = ", ".join(f"'{v}'" for v in values)
        parts.append(f"SELECT '{c}', 'allowed_values', CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({vs})) AS BIGINT) FROM ride_log")
    for c in RAW_FINITE:
        parts.append(f"SELECT '{c}', 'finite', CAST(count(*) FILTER (WHERE isnan({c}) OR isinf({c})) AS BIGINT) FROM ride_log")
    return parts


# Reference SQL (DuckDB) of the raw schema validation counts.
RAW_SCHEMA_VALIDATION_SQL = " UNION ALL ".join(_validation_parts())


# Trip columns whose text must parse as a typed value.
_TYPED_COLUMNS = [f.name for f in TRIP_SCHEMA.fields if not isinstance(f.dataType, T.StringType)]


def line_violations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``lines`` with ``reason`` and ``column_name`` of the first schema break.

    A line breaks the schema when it has other than 13 cells
    (``cell_count``), or a non-empty cell that does not parse as its
    column's type (``bad_value``, naming the first such column).  Valid
    lines get NULL in both columns.
    """
    from velostar.sources.csv_trips import cell_count, split_cells, typed_cell

    # Steps of their own, so that each line is split and each cell converted once.
    parsed = lines.select("*", split_cells(F.col(line_col)).alias("_cells"), cell_count(F.col(line_col)).alias("_n"))
    cells = F.col("_cells")
    first_bad = F.lit(None).cast("string")
    for c in reversed(_TYPED_COLUMNS):
        cell = cells[c]
        broken = cell.isNotNull() & (cell != "") & typed_cell(cell, c).isNull()
        first_bad = F.when(broken, F.lit(c)).otherwise(first_bad)
    miscounted = F.col("_n") != len(TRIP_COLUMNS)
    checked = parsed.select(*lines.columns, miscounted.alias("_miscounted"), F.when(~miscounted, first_bad).alias("column_name"))
    reason = F.when(F.col("_miscounted"), F.lit("cell_count")).when(F.col("column_name").isNotNull(), F.lit("bad_value"))
    return checked.select(*lines.columns, reason.alias("reason"), "column_name")
