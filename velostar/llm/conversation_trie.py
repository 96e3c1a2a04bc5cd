"""A trie of conversations: which openings they share, and how many tokens' worth of text sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.staging import small_side, staged

# Rows of whole conversations that a task holds at once as one shard of the trie.
SHARD_ROWS = 200_000
# A node with more children than this counts as busy; there are few such nodes, whatever the input.
BUSY_CHILDREN = 10_000

NODE = ["node_a", "node_b"]
PARENT = ["up_a", "up_b"]
PREFIXES = "conv_id long, depth long, chars long, ends boolean, node_a long, node_b long, up_a long, up_b long"


class Trie(NamedTuple):
    """``nodes``: one row for each distinct opening.  ``ends``: one row for each conversation, with the node of all its turns.

    ``node_a`` and ``node_b`` name a node in both.
    """

    nodes: DataFrame
    ends: DataFrame


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each turn, sorted by conversation and order, the digest of all turns up to it."""
    conv, depth, before, held = None, 0, bytes(16), None
    for batch in batches:
        ids, turns = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        rows = [] if held is None else [held]
        for i, turn, chars in zip(ids, turns, batch.column(2).to_pylist(), strict=True):
            if i != conv:
                # The first row of a conversation stands for its empty opening.
                conv, depth, before = i, 0, bytes(16)
                rows.append((i, 0, 0, before, before))
                continue
            here = hashlib.blake2b(before + turn, digest_size=16).digest()
            depth += 1
            rows.append((i, depth, chars, here, before))
            before = here
        if rows:
            yield _prefix_batch(rows[:-1], rows[-1][0])
            held = rows[-1]
    if held is not None:
        yield _prefix_batch([held], None)


def _prefix_batch(rows: list[tuple], following: int | None) -> pa.RecordBatch:
    ids = np.array([r[0] for r in rows] + [-1], np.int64)
    last = ids[:-1] != ids[1:]
    if len(rows):
        last[-1] = rows[-1][0] != following
    keys = [np.frombuffer(b"".join(r[k] for r in rows), "<i8").reshape(-1, 2) for k in (3, 4)]
    columns = [ids[:-1], np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64), last, *(k[:, j].copy() for k in keys for j in (0, 1))]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["conv_id", "depth", "chars", "ends", *NODE, *PARENT])


def node_slots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.uint64]:
    """Minimal perfect hash of the distinct digests ``a, b``: sorted hash values, each row's slot, and the seed.

    A digest's slot is the rank of its hash value.  Slots are checked
    against whole digests; if two digests share one, the next seed is tried.
    """
    seed = np.uint64(0)
    while True:
        values, first, slots = np.unique(_mix(a, b, seed), return_index=True, return_inverse=True)
        if np.array_equal(a[first][slots], a) and np.array_equal(b[first][slots], b):
            return values, slots, seed
        seed += np.uint64(1)


def _mix(a: np.ndarray, b: np.ndarray, seed: np.uint64) -> np.ndarray:
    return a.view(np.uint64) + b.view(np.uint64) * (seed * np.uint64(2) + np.uint64(0x9FB21C651E98DF25))


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Tables of whole conversations; the parts of one longer than ``most`` rows come alone, but for its last one."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < most:
            continue
        table = pa.Table.from_batches(held)
        ids = table.column(0).to_numpy()
        cut = int(np.searchsorted(ids, ids[-1])) or rows
        yield table.slice(0, cut)
        held, rows = table.slice(cut).to_batches(), rows - cut
    if rows:
        yield pa.Table.from_batches(held)


def subtree_sums(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """What the conversations of each shard add to the subtrees of their nodes.

    Rows come by conversation, deepest first.  Slots number a shard's
    nodes, their values are scattered into flat arrays, and each depth, from
    the deepest up, is added to the slots of its parents.
    """
    open_conv, carried = None, np.zeros(2, np.int64)
    for table in _shards(batches, most):
        conv, depth, a, b, up_a, up_b, leaves, saved = (table.column(i).to_numpy() for i in range(8))
        values = np.stack([leaves, saved], axis=1)
        if conv[0] == open_conv:
            # Deeper parts of this conversation lay in earlier shards.
            values[0] += carried
        open_conv, carried = conv[-1], values[conv == conv[-1]].sum(axis=0)
        hashes, slots, seed = node_slots(a, b)
        n = len(hashes)
        sums, level, parent, row = np.zeros((n, 2), np.int64), np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
        np.add.at(sums, slots, values)
        level[slots], row[slots] = depth, np.arange(len(slots))
        above = np.minimum(np.searchsorted(hashes, _mix(up_a, up_b, seed)), n - 1)
        found = (a[row[above]] == up_a) & (b[row[above]] == up_b) & (depth > 0)
        parent[slots[found]] = above[found]
        order = np.argsort(-level, kind="stable")
        for nodes in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
            inner = nodes[parent[nodes] >= 0]
            np.add.at(sums, parent[inner], sums[inner])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[row], b[row], sums[:, 0].copy(), sums[:, 1].copy())], [*NODE, "n_leaves", "saved_tokens"])


def _with_parent(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``.  Parents of very many nodes are sent to all tasks, so that no task gets all their children."""
    parents = nodes.filter("n_children > 0").select(F.col("node_a").alias("up_a"), F.col("node_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = small_side(parents.filter(F.col("n_children") > BUSY_CHILDREN).drop("n_children"))
    others = parents.filter(F.col("n_children") <= BUSY_CHILDREN).drop("n_children")
    inner, root = nodes.filter("depth > 0"), nodes.filter("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = inner.join(busy, PARENT).unionByName(inner.join(busy, PARENT, "left_anti").join(others, PARENT))
    return found.unionByName(root)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_rows: int = SHARD_ROWS) -> Trie:
    """The trie of all openings of the conversations in ``turns``: ``conv_id, turn, role, text``.

    The first d turns of a conversation, in order of ``turn``, are its
    opening of depth d; equal openings (roles and texts) are one node, and
    the empty opening is the root.  ``nodes`` has

    * ``conv_id``, the smallest conversation that starts so, and ``depth``;
      together they are unique; ``parent_conv_id`` is null for the root,
    * ``n_convs``, the conversations that start so, and ``n_children``,
    * ``n_leaves``, the childless nodes of its subtree, itself included,
    * ``saved_tokens``, the characters that need no second pass if each node
      of its subtree is worked on once and not for each conversation.

    ``conversations`` may name more conversations (``conv_id``), which have
    no turns.  Ids must be whole numbers; rows without one are left out.  A
    null role or text counts as empty, a null ``turn`` comes first, and turns
    of one number are ordered by a hash of what they say.  Repeated rows are
    repeated turns.  Without any conversation there are no nodes.

    Texts are hashed where they are read and never shuffled.  A task goes
    through one conversation's turns after the other and holds
    ``shard_rows`` of them, however long a conversation is.
    """
    spoken = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn"),
        F.unhex(F.md5(F.concat(F.length(_text("role")).cast("string"), F.lit(":"), _text("role"), _text("text")))).alias("said"),
        F.length(_text("text")).cast("long").alias("chars"),
    )
    ids = spoken.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna())
    roots = ids.distinct().withColumn("said", F.lit(None).cast("binary"))
    rows = spoken.unionByName(roots, allowMissingColumns=True).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", F.col("said").isNotNull(), F.col("turn").asc_nulls_first(), "said")
    prefixes = staged(rows.select("conv_id", "said", "chars").mapInArrow(_digests, PREFIXES), "trie-prefixes")

    counted = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("chars").alias("chars"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
    )
    counted = staged(counted, "trie-nodes")
    children = counted.filter("depth > 0").groupBy(F.col("up_a").alias("node_a"), F.col("up_b").alias("node_b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(counted.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-children")

    # A node's own values lie with its smallest conversation, so that each counts once.
    path = ["conv_id", "depth", *NODE, *PARENT]
    zero = F.lit(0).cast("long")
    own = nodes.select(*path, (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    rows = prefixes.select(*path, zero.alias("n_leaves"), zero.alias("saved_tokens")).unionByName(own)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    parts = rows.mapInArrow(lambda batches: subtree_sums(batches, shard_rows), "node_a long, node_b long, n_leaves long, saved_tokens long")
    sums = parts.groupBy(*NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    result = _with_parent(nodes).join(sums, NODE)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", *NODE]
    return Trie(result.select(*columns), prefixes.filter("ends").select(*NODE, "conv_id"))
