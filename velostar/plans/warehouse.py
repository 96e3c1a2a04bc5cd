"""Warehouse tables in the Spark catalog, with all-or-nothing loads.

Spark has no transaction spanning several Parquet tables, so a load works
through a load log:

1. every table carries a ``load_id`` partition column;
2. a load writes its rows into its own ``load_id`` folder of each table
   (replacing whatever an earlier failed attempt of the same id left), and
   the same pass checks them against the declared lengths;
3. only when all six writes succeeded and every row fits are the folders
   registered and one row appended to the load log.

Readers see a table through ``read``, which keeps only partitions whose
``load_id`` is in the log: either all six appends of a load are visible or
none is.  A load id already in the log is never written again, so repeating
a committed load adds nothing.  A rewrite of one table (a merge or repair)
writes the new rows under a fresh id and commits it as replacing the table:
from that log entry on, older loads of that table are no longer visible.
Writes are single-writer: one load at a time.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.plans.star_transform import conform, run_concurrently
from velostar.schemas import STAR_LOAD_ORDER, STAR_TABLES, varchar_limits

LOG_TABLE = "load_log"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_offered", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
SETUP_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


class LoadRejected(RuntimeError):
    """An offered row does not fit its table; nothing of the load is visible."""


class Warehouse:
    """The six star tables and the load log below one root folder.

    ``db`` is the catalog database holding them; tables are external
    (``LOCATION`` below ``root``), so a new session that calls ``create``
    again sees the same data.
    """

    def __init__(self, spark: SparkSession, root: str, db: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.db = db or f"velostar_{uuid.uuid4().hex[:8]}"

    # -- declaration -----------------------------------------------------

    def create(self) -> DataFrame:
        """Declare the six typed tables and the load log if absent.

        Returns one row per declared column: ``table_name, position,
        column_name, data_type`` as declared.  Running it again changes
        nothing.
        """
        s = self.spark
        s.sql(f"CREATE DATABASE IF NOT EXISTS {self.db} LOCATION '{self.root}/_database'")
        for t in STAR_LOAD_ORDER:
            cols = ", ".join(f"`{c}` {d.upper()}" for c, d in STAR_TABLES[t])
            s.sql(
                f"CREATE TABLE IF NOT EXISTS {self.db}.{t} ({cols}, load_id STRING) USING parquet "
                f"PARTITIONED BY (load_id) LOCATION '{self.root}/{t}'"
            )
            self._recover(t)
        s.sql(
            f"CREATE TABLE IF NOT EXISTS {self.db}.{LOG_TABLE} "
            "(load_id STRING, seq BIGINT, committed_at TIMESTAMP, tables INT, replaces STRING) "
            f"USING parquet LOCATION '{self.root}/{LOG_TABLE}'"
        )
        return self.described()

    def _recover(self, table: str) -> None:
        # Register partitions that earlier sessions wrote at the location; a
        # fresh location has none yet.
        try:
            self.spark.sql(f"ALTER TABLE {self.db}.{table} RECOVER PARTITIONS")
        except Exception as exc:
            if "does not exist" not in str(exc):
                raise

    def described(self) -> DataFrame:
        """The declared columns as the catalog records them."""
        rows = []
        for t in STAR_LOAD_ORDER:
            desc = self.spark.sql(f"DESCRIBE TABLE {self.db}.{t}").collect()
            pos = 0
            for r in desc:
                name = r["col_name"]
                if name.startswith("#") or name == "" or name == "load_id":
                    if name.startswith("# Partition"):
                        break
                    continue
                pos += 1
                rows.append((t, pos, name, r["data_type"]))
        return self.spark.createDataFrame(rows, SETUP_SCHEMA)

    # -- reading ---------------------------------------------------------

    def _log(self) -> DataFrame:
        return self.spark.table(f"{self.db}.{LOG_TABLE}")

    def committed_ids(self, table: str | None = None) -> DataFrame:
        """Load ids visible in ``table`` (all committed ids when ``None``)."""
        log = self._log()
        if table is None:
            return log.select("load_id")
        cut = log.filter(F.col("replaces") == table).agg(F.max("seq").alias("cut")).first()["cut"]
        if cut is not None:
            log = log.filter(F.col("seq") >= cut)
        return log.select("load_id")

    def is_committed(self, load_id: str) -> bool:
        return self._log().filter(F.col("load_id") == load_id).limit(1).count() > 0

    def read(self, table: str, load_ids: Iterable[str] | None = None) -> DataFrame:
        """The visible rows of ``table``: those of committed loads, or only of ``load_ids``; declared columns.

        The committed ids (one per load, a short list) become a filter on the
        partition column, so Spark prunes every other partition before
        reading any file.
        """
        cols = [c for c, _ in STAR_TABLES[table]]
        ids = [r["load_id"] for r in self.committed_ids(table).collect()]
        if load_ids is not None:
            ids = sorted(set(ids) & set(load_ids))
        data = self.spark.table(f"{self.db}.{table}")
        return data.filter(F.col("load_id").isin(ids)).select(*cols)

    # -- loading ---------------------------------------------------------

    def _write(self, table: str, df: DataFrame, load_id: str) -> tuple[int, int]:
        """Write ``df`` to the load's own folder of ``table``; nothing reads it yet.

        Returns the rows written and those that break a declared length
        (in characters), counted in the same pass.
        """
        bad = F.lit(False)
        for c, n in varchar_limits(table).items():
            bad = bad | F.coalesce(F.char_length(c) > n, F.lit(False))
        seen = Observation()
        rows = conform(df, table).observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(bad).alias("bad"))
        rows.write.mode("overwrite").parquet(self._folder(table, load_id))
        return int(seen.get.get("rows", 0)), int(seen.get.get("bad", 0))

    def _folder(self, table: str, load_id: str) -> str:
        return f"{self.root}/{table}/load_id={load_id}"

    def _register(self, table: str, load_id: str) -> None:
        name, folder = f"{self.db}.{table}", self._folder(table, load_id)
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (load_id = '{load_id}') LOCATION '{folder}'")
        self.spark.catalog.refreshTable(name)

    def _add(self, table: str, df: DataFrame, load_id: str, replaces: str | None = None) -> None:
        _, bad = self._write(table, df, load_id)
        if bad:
            raise LoadRejected(f"{bad} rows for {table} exceed declared lengths")
        self._register(table, load_id)
        self._commit(load_id, 1, replaces)

    def _commit(self, load_id: str, tables: int, replaces: str | None = None) -> None:
        last = self._log().agg(F.max("seq").alias("m")).first()["m"]
        log = self.spark.createDataFrame(
            [(load_id, (last or 0) + 1, _dt.datetime.now(_dt.timezone.utc), tables, replaces)],
            "load_id string, seq bigint, committed_at timestamp, tables int, replaces string",
        )
        log.write.insertInto(f"{self.db}.{LOG_TABLE}")

    def load(self, offered: Mapping[str, DataFrame], load_id: str) -> DataFrame:
        """Append the offered tables as one all-or-nothing load.

        Returns ``table_name, rows_offered, status`` per table, status
        ``committed`` for all or ``rolled_back`` for all.  The tables are
        written at the same time, each in one pass that also checks its rows;
        a row too long for its table leaves the whole load unregistered.  A
        load id already committed is not written again.
        """
        names = [t for t in STAR_LOAD_ORDER if t in offered]
        if self.is_committed(load_id):
            counts = run_concurrently(lambda t: (offered[t].count(), 0), names, 6)
            status = "committed"
        else:
            counts = run_concurrently(lambda t: self._write(t, offered[t], load_id), names, 6)
            status = "rolled_back" if any(bad for _, bad in counts) else "committed"
            if status == "committed":
                for t in names:
                    self._register(t, load_id)
                self._commit(load_id, len(names))
        return self.spark.createDataFrame([(t, n, status) for t, (n, _) in zip(names, counts, strict=True)], REPORT_SCHEMA)

    def load_or_raise(self, offered: Mapping[str, DataFrame], load_id: str) -> DataFrame:
        """``load``, raising ``LoadRejected`` when the load rolls back."""
        report = self.load(offered, load_id)
        if report.filter(F.col("status") == "rolled_back").limit(1).count():
            raise LoadRejected(f"load {load_id} rolled back: rows exceed declared lengths")
        return report

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Plain append of ``df`` to one table, visible at once; no duplicate check."""
        lid = load_id or f"append-{uuid.uuid4().hex[:12]}"
        self._add(table, df, lid)

    def seed(self, initial: Mapping[str, DataFrame], load_id: str = "initial") -> None:
        """Start tables with rows that earlier loads left, kept exactly as they are.

        Such rows may break today's declared lengths, so these are not checked.
        """
        if self.is_committed(load_id):
            return
        for t in STAR_LOAD_ORDER:
            if t in initial:
                cols = [c for c, _ in STAR_TABLES[t]]
                initial[t].select(*cols).write.mode("overwrite").parquet(self._folder(t, load_id))
                self._register(t, load_id)
        self._commit(load_id, len(initial))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace all visible rows of ``table`` with ``df`` in one log append.

        ``df`` may read the table itself: it is staged first, so the rewrite
        never reads what it is writing.
        """
        lid = f"rewrite-{uuid.uuid4().hex[:12]}"
        staged = f"{self.root}/_staged/{table}-{lid}"
        df.write.parquet(staged)
        self._add(table, self.spark.read.parquet(staged), lid, replaces=table)


def _star_load_sql() -> str:
    from velostar.plans.star_transform import _star_sql

    parts = []
    for t, sql in _star_sql().items():
        bad = " OR ".join(f"length({c}) > {n}" for c, n in varchar_limits(t).items()) or "false"
        parts.append(f"SELECT '{t}' AS table_name, {STAR_LOAD_ORDER.index(t)} AS k, count(*) AS n, count(*) FILTER (WHERE {bad}) AS bad FROM ({sql}) x")
    counts = " UNION ALL ".join(parts)
    return f"""
WITH c AS ({counts})
SELECT table_name, n AS rows_offered,
  CASE WHEN (SELECT sum(bad) FROM c) > 0 THEN 'rolled_back' ELSE 'committed' END AS status
FROM c
"""


# Reference SQL (DuckDB) of the all-or-nothing star load report.
WAREHOUSE_STAR_LOAD_SQL = _star_load_sql()
