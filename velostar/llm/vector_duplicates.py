"""Near-duplicate vectors within a label, found with an inverted multi-index.

A vector is cut into halves, and each half has its own codebook, so two small
codebooks make a fine grid of cells.  Every vector lies in one cell and
visits the cells that are nearest to it, nearest first, until a neighbour at
the threshold would be met with the wanted chance.  Whoever meets in a cell is
compared in full.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.components import components
from velostar.llm.staging import staged

# Vectors on each side of one comparison; a fuller cell is compared block by block.
BLOCK = 1024


class Index(NamedTuple):
    """A codebook for each half, and how far beyond the nearest cell a search goes."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    centres = points[rng.choice(len(points), size, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(axis=1)
        for k in range(size):
            if (mine := nearest == k).any():
                centres[k] = points[mine].mean(axis=0)
    return centres


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(squares, 0))


def _excess(points: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """For each half, how much farther each centre is than the nearest one."""
    half = len(books[0][0])
    found = [_distances(part, book) for part, book in zip((points[:, :half], points[:, half:]), books, strict=True)]
    return [d - d.min(axis=1)[:, None] for d in found]


def build_index(sample: np.ndarray, cells: int, threshold: float, recall: float, seed: int = 6) -> Index:
    """Fit both codebooks on sampled unit vectors, and measure the reach.

    Each sampled vector gets a made-up neighbour whose cosine is just the
    threshold; the reach is what ``recall`` of them need to be found.
    """
    rng, half = np.random.default_rng(seed), max(1, sample.shape[1] // 2)
    size = min(max(2, round(math.sqrt(cells))), len(np.unique(sample, axis=0)))
    books = tuple(_codebook(part, size, rng) for part in (sample[:, :half], sample[:, half:]))
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(axis=1)[:, None] * sample
    noise /= np.maximum(np.linalg.norm(noise, axis=1), 1e-12)[:, None]
    near = threshold * sample + math.sqrt(1 - threshold**2) * noise
    rows = np.arange(len(sample))
    away = [e[rows, o.argmin(axis=1)] for e, o in zip(_excess(sample, books), _excess(near, books), strict=True)]
    return Index(books, float(np.quantile(np.hypot(*away), recall)) + 1e-9)


def nearest_cells(one: np.ndarray, other: np.ndarray, reach: float) -> list[int]:
    """Multi-sequence traversal: cells by rising joint excess of the two halves, up to ``reach``."""
    a, b = np.argsort(one, kind="stable"), np.argsort(other, kind="stable")
    heap, seen, cells = [(0.0, 0, 0)], {(0, 0)}, []
    while heap:
        away, i, j = heapq.heappop(heap)
        if away > reach * reach:
            break
        cells.append(int(a[i]) * len(other) + int(b[j]))
        for p in ((i + 1, j), (i, j + 1)):
            if p not in seen and p[0] < len(a) and p[1] < len(b):
                seen.add(p)
                heapq.heappush(heap, (float(one[a[p[0]]] ** 2 + other[b[p[1]]] ** 2), *p))
    return cells


def _unit(vectors: pd.Series) -> np.ndarray:
    points = np.array(vectors.tolist(), float)
    return points / np.linalg.norm(points, axis=1)[:, None]


def _compare(block: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the members of a cell and its visitors: counts, and one link to each group's smallest id."""
    home, guest = block[~block.visits], block[block.visits]
    if not len(home) or not len(guest):
        return pd.DataFrame({"id": [], "n": [], "low": []}).astype("int64")
    i, j = np.nonzero(_unit(home.vector) @ _unit(guest.vector).T >= threshold)
    a, b = home.id.to_numpy()[i], guest.id.to_numpy()[j]
    # Two vectors can meet in either one's cell; that of the smaller number counts if both visit.
    cell, own = int(block.cell.iloc[0]), guest.own.to_numpy()[j]
    seen = np.zeros(len(a), bool)
    for k in np.flatnonzero(own < cell):
        seen[k] = own[k] in home.cells.iloc[i[k]]
    keep = ~seen & ((own != cell) | (a < b))
    a, b, na, nb = a[keep], b[keep], home.copies.to_numpy()[i[keep]], guest.copies.to_numpy()[j[keep]]
    ids, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    counts = np.bincount(place, np.concatenate((nb, na)), len(ids)).astype(np.int64)
    one, other, low, before = place[: len(a)], place[len(a) :], np.arange(len(ids)), None
    while before is None or (low != before).any():
        before = low.copy()
        least = np.minimum(low[one], low[other])
        np.minimum.at(low, one, least)
        np.minimum.at(low, other, least)
        low = low[low]
    return pd.DataFrame({"id": ids, "n": counts, "low": ids[low]})


def vector_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    threshold: float = 0.98, recall: float = 0.99, sample_rows: int = 20_000, cell_rows: int = 128,
) -> DataFrame:
    """``id_col, n_links, component_id, kept`` for each row.

    Rows are linked if their labels are equal and not null and the cosine of
    their vectors, in double precision, is at least ``threshold``.  No pair
    below it is linked; about ``recall`` of those just at it are found, and
    nearly all closer ones.  ``n_links`` counts linked rows, equal vectors
    included, ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks that row.

    Vectors that are null, empty, zero or hold null or non-finite numbers
    have no links, nor have rows with a null id; such rows are kept.
    Vectors of different lengths are never linked.  Ids are taken as unique;
    rows that repeat one with the same vector are counted as links.

    The codebooks are fitted on at most about ``sample_rows`` vectors; the
    index holds all of them.  Equal vectors are compared once.  Pairs are
    never listed: a comparison gives one row for each vector with a link.
    """
    spark, v = vectors.sparkSession, F.col("vector")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists(v, lambda x: x != 0)
    keys = [F.when(usable, F.xxhash64("vector", F.lit(i))).alias(f"key{i}") for i in (1, 2)]
    rows = staged(rows.select("id", "label", "vector", *keys), "vectors")
    by = ["label", "key1", "key2"]
    classes = rows.filter("key1 is not null").groupBy(*by).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = staged(classes, "vector-classes")
    found = []
    sizes = classes.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("label").alias("labels")).collect()
    for size, n, labels in sizes:
        mine = classes.filter(F.size("vector") == size)
        share = min(1.0, sample_rows / n)
        sample = mine.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, math.ceil(share * 1_000_000))).select("vector").toPandas()
        if len(sample) < 2:
            sample = mine.select("vector").limit(2).toPandas()
        index = build_index(_unit(sample.vector), math.ceil(n / max(1, labels) / cell_rows), threshold, recall)
        found.append(_links(mine, index, threshold))
    links = found[0] if found else spark.createDataFrame([], "id long, n long, low long")
    for more in found[1:]:
        links = links.unionByName(more)
    links = staged(links, "vector-links")
    groups = components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    ends = classes.join(counts, "id", "left").join(groups, "id", "left").select(
        *by, (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    joined = rows.join(ends, by, "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def _links(classes: DataFrame, index: Index, threshold: float) -> DataFrame:
    """``id, n, low``: for each comparison and linked vector the links found, and the smallest id of its group."""

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            one, other = _excess(_unit(vectors), index.books)
            yield pd.Series([nearest_cells(a, b, index.reach) for a, b in zip(one, other, strict=True)])

    visits = F.pandas_udf(place, "array<long>")
    placed = staged(classes.select("label", "id", "copies", "vector", visits("vector").alias("cells")), "vector-cells")
    placed = placed.withColumn("own", F.element_at("cells", 1))
    guests = placed.select("label", "id", F.explode("cells").alias("cell"))
    full = guests.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("guests"))
    full = full.join(placed.groupBy("label", F.col("own").alias("cell")).agg(F.count(F.lit(1)).alias("members")), ["label", "cell"])
    blocks = full.select("label", "cell", *[F.ceil(F.col(c) / BLOCK).cast("int").alias(c) for c in ("members", "guests")])
    spread = F.xxhash64("id", F.lit(5))

    def dealt(rows: DataFrame, visits: bool) -> DataFrame:
        mine, others = ("guests", "members") if visits else ("members", "guests")
        part = F.pmod(spread, F.col(mine)).cast("int").alias(mine)
        every = F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others)
        return rows.join(blocks, ["label", "cell"]).select(
            "label", "cell", "id", "copies", "vector", "cells", "own", F.lit(visits).alias("visits"), part, every
        )

    home = dealt(placed.withColumn("cell", F.col("own")), False)
    both = home.unionByName(dealt(placed.withColumn("cell", F.explode("cells")), True))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return _compare(block, threshold)

    return both.groupBy("label", "cell", "members", "guests").applyInPandas(compare, "id long, n long, low long")
