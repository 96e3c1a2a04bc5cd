"""Column-level DataFrame operators: rename, constants, casts, fills, filters, limits.

Each is a single projection or filter, so chains of them collapse into one
code-generated stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``{output: input}`` pairs in the given order; one input may feed several outputs."""
    return df.select(*[F.col(src).alias(out) for out, src in mapping.items()])


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add literal columns, e.g. placeholder attributes."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)) for k, v in values.items()})


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns to the given types; a value that does not fit becomes NULL unless ``strict``."""
    return df.withColumns({c: (F.col(c).cast(t) if strict else F.col(c).try_cast(t)) for c, t in types.items()})


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs (and NaN in double columns) with per-column defaults."""
    types = dict(df.dtypes)
    out = {}
    for c, v in defaults.items():
        col = F.col(c)
        missing = col.isNull() | F.isnan(col) if types[c] in ("double", "float") else col.isNull()
        out[c] = F.when(missing, F.lit(v)).otherwise(col)
    return df.withColumns(out)


def require(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every column of ``cols`` is present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of ``cols`` (NULLs equal each other), as a two-phase aggregate."""
    return df.select(*cols).distinct()


def limit_rows(df: DataFrame, n: int | None, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, NULLs last); all rows when ``n`` is None.

    Spark runs it as a per-task top-n and a merge of at most ``n`` rows per
    task, so only the kept rows move.
    """
    if n is None:
        return df
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def roles(df: DataFrame, variants: Sequence[Mapping[str, Column]]) -> DataFrame:
    """One output row per input row and variant, from a single pass over ``df``.

    Each variant maps output names to expressions of the input row (for
    instance the start and the end station of a trip).  The variants are
    exploded from an array of structs, so the input is read and computed
    once, where a union of per-variant selects would evaluate it once per
    variant.
    """
    names = list(variants[0])
    structs = [F.struct(*[v[n].alias(n) for n in names]) for v in variants]
    return df.select(F.explode(F.array(*structs)).alias("_r")).select(*[F.col(f"_r.{n}").alias(n) for n in names])
