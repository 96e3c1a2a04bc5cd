"""Repair of broken conversations by the cheapest edits, found with a parallel Viterbi search."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from velostar.llm.staging import staged

# A whole conversation is an optional system turn, then user and assistant turns in pairs, or nothing.
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
FIRST, SYSTEM, USER, ASSISTANT = range(4)
# The state after a further user or assistant turn, whichever is due.
DUE = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
NEVER = 1 << 40
# Turns of one conversation that a task looks at as one chunk.
CHUNK_TURNS = 4096

Costs = tuple[int, int, int, int]


class Repair(NamedTuple):
    """``conversations``: one row each, with faults, cost and edits.  ``turns``: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


def _with_inserts(costs: Costs) -> Costs:
    c = list(costs)
    c[USER], c[ASSISTANT] = min(c[USER], INSERT + c[ASSISTANT]), min(c[ASSISTANT], INSERT + c[USER])
    return min(c[FIRST], INSERT + c[USER]), min(c[SYSTEM], INSERT + c[USER]), c[USER], c[ASSISTANT]


COMPLETE = _with_inserts((0, NEVER, NEVER, 0))


def _kept(code: str, state: int) -> int | None:
    """The state after keeping a turn with its role; None if the role can't stand here."""
    role = code.lower()
    if role == "s" and state == FIRST:
        return SYSTEM
    return DUE[state] if role == ("a" if DUE[state] == ASSISTANT else "u") else None


@lru_cache(maxsize=1 << 13)
def costs_to_end(codes: str, end: Costs) -> tuple[Costs, ...]:
    """For each turn of a chunk, and its end, what the rest costs from each state; ``end`` is what follows the chunk.

    A turn's code is the initial of its role, a capital one if the text is
    cut off, or ``x`` if the turn has to go.
    """
    steps = [end]
    for code in reversed(codes):
        after, costs = steps[-1], []
        extra = CUT_OFF if code.isupper() else 0
        for state in range(4):
            best = DELETE + after[state]
            if code != "x":
                kept = _kept(code, state)
                best = min(best, REROLE + extra + after[DUE[state]], NEVER if kept is None else extra + after[kept])
            costs.append(best)
        steps.append(_with_inserts(tuple(costs)))
    return tuple(reversed(steps))


@lru_cache(maxsize=1 << 13)
def least_edits(codes: str, end: Costs, state: int, last: bool) -> tuple[str, int, int]:
    """Edits of a chunk entered in ``state``, their cost, and the state after it.

    Of equally cheap edits these have the first names in the alphabet:
    delete, insert, keep, rerole.  In the result D is a deleted turn and K
    a kept one, u and a are turns that get this role, and U and A are turns
    inserted before the next.
    """
    costs, edits, total, i = costs_to_end(codes, end), [], 0, 0
    while i < len(codes) or (last and state not in (FIRST, ASSISTANT)):
        here, due = costs[i][state], DUE[state]
        role = "a" if due == ASSISTANT else "u"
        if i < len(codes) and here == DELETE + costs[i + 1][state]:
            edits.append("D")
            total, i = total + DELETE, i + 1
        elif here == INSERT + costs[i][due]:
            edits.append(role.upper())
            total, state = total + INSERT, due
        else:
            extra = CUT_OFF if codes[i].isupper() else 0
            kept = _kept(codes[i], state)
            if kept is not None and here == extra + costs[i + 1][kept]:
                edits.append("K")
                total, state = total + extra, kept
            else:
                edits.append(role)
                total, state = total + REROLE + extra, due
            i += 1
    return "".join(edits), total, state


def _start_costs(codes: pd.Series, end: pd.Series) -> pd.Series:
    """A chunk's costs at its start, less the lowest of them; null where there are no codes."""

    def start(c: str | None, e: np.ndarray) -> list[int] | None:
        if c is None:
            return None
        first = costs_to_end(c, tuple(int(x) for x in e))[0]
        return [x - min(first) for x in first]

    return pd.Series([start(c, e) for c, e in zip(codes, end, strict=True)])


def _settled(chunks: DataFrame) -> DataFrame:
    """``chunks`` with ``end``, the costs that follow each, up to a constant.

    All chunks start at once: the last of a conversation knows its end, the
    others guess that every state costs the same.  A chunk whose follower
    turned out otherwise runs again.  After a few turns the costs hardly
    depend on the guess, but for a constant that doesn't matter, so few
    passes are needed.
    """
    cost = F.pandas_udf(_start_costs, "array<long>")
    guess = F.when(F.col("last"), F.array(*[F.lit(c).cast("long") for c in COMPLETE])).otherwise(F.array(*[F.lit(0).cast("long")] * 4))
    chunks = staged(chunks.withColumn("end", guess).withColumn("start", cost("codes", "end")), "repair-costs")
    follower = F.lead("start").over(Window.partitionBy("conv_id").orderBy("chunk"))
    while True:
        stale = ~F.col("last") & (F.col("follower") != F.col("end"))
        seen = Observation()
        checked = chunks.withColumn("follower", follower).withColumn("stale", stale)
        checked = staged(checked.observe(seen, F.count_if("stale").alias("stale")), "repair-checked")
        if not seen.get["stale"]:
            return checked.drop("start", "follower", "stale")
        end = F.when(F.col("stale"), F.col("follower")).otherwise(F.col("end"))
        again = checked.withColumn("end", end).withColumn("new", cost(F.when(F.col("stale"), F.col("codes")), "end"))
        chunks = staged(again.withColumn("start", F.coalesce("new", "start")).drop("new", "follower", "stale"), "repair-costs")


def _exits(codes: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([[least_edits(c, tuple(int(x) for x in e), s, bool(z))[2] for s in range(4)] for c, e, z in zip(codes, end, last, strict=True)])


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk is entered, from the states in which the chunks before it are left."""
    conv, state = None, FIRST
    for batch in batches:
        entered = []
        for c, exits in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if c != conv:
                conv, state = c, FIRST
            entered.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(entered, pa.int32())], ["conv_id", "chunk", "state"])


def _edits(codes: pd.Series, end: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    found = [least_edits(c, tuple(int(x) for x in e), int(s), bool(z))[:2] for c, e, s, z in zip(codes, end, state, last, strict=True)]
    return pd.DataFrame(found, columns=["edits", "cost"])


def cheapest_edits(chunks: DataFrame) -> DataFrame:
    """``conv_id, chunk, edits, cost`` for the chunks ``conv_id, chunk, codes, last`` of coded conversations."""
    chunks = _settled(chunks)
    later = chunks.filter("chunk > 0").select("conv_id").distinct()
    cut = chunks.join(later, "conv_id", "left_semi").withColumn("exits", F.pandas_udf(_exits, "array<int>")("codes", "end", "last"))
    ordered = cut.select("conv_id", "chunk", "exits").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    entries = ordered.mapInArrow(_entries, "conv_id long, chunk long, state int")
    edits = F.pandas_udf(_edits, "edits string, cost long")("codes", "end", F.coalesce("state", F.lit(FIRST)), "last")
    return chunks.join(entries, ["conv_id", "chunk"], "left").select("conv_id", "chunk", edits.alias("e")).select("conv_id", "chunk", "e.*")


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, chunk_turns: int = CHUNK_TURNS) -> Repair:
    """Repair the conversations in ``turns``: ``conv_id, turn, role, text``.

    A turn's first fault counts: ``blank`` (nothing but white space),
    ``duplicate`` (role and text were there before) or ``truncated`` (the
    text doesn't end with ``.``, ``!`` or ``?``).  ``illegal`` counts
    neighbours whose roles can't follow each other, ``gaps`` the missing turn
    numbers.  Blank and duplicate turns have to go.  Edits lead at least cost
    to an optional system turn followed by pairs of user and assistant turns:
    Keep 0, Rerole to user or assistant 1, Delete 2, Insert an empty turn 5;
    a truncated turn that stays costs 5 more.  ``audit`` lists the edits'
    initials in order, of equally cheap ones the first in the alphabet.
    ``turns`` of the result are the repaired ``conv_id, place, role, text``,
    where ``place`` (a pair of numbers) gives their order.

    Turns are ordered by ``turn``, nulls first, then role and text; a null
    role or text counts as empty.  Ids must be whole numbers; rows without
    one are left out.  ``conversations`` may name more conversations
    (``conv_id``), which have no turns and thus no faults.

    Long conversations are searched in chunks of ``chunk_turns`` turns that
    run at the same time; texts are joined by row, never gathered.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    tied = F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("role", "text"))
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    rows = rows.select("*", tied.alias("tied"), said.alias("said"), F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1)).alias("tail"), F.monotonically_increasing_id().alias("row"))
    rows = staged(rows, "repair-turns")

    order = [F.col("turn").asc_nulls_first(), F.col("tied")]
    per_conv = Window.partitionBy("conv_id").orderBy(*order)
    initial = F.substring("role", 1, 1)
    known = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(*order)) > 1
    fault = F.when(F.col("tail") == "", "blank").when(known, "duplicate").when(~F.col("tail").isin(".", "!", "?"), "truncated")
    pair = F.concat(F.lag(initial).over(per_conv), initial)
    placed = rows.select("conv_id", "turn", "row", (F.row_number().over(per_conv) - 1).cast("long").alias("place"), fault.alias("fault"), initial.alias("initial"), pair.alias("pair"), F.lag("row").over(per_conv).isNotNull().alias("follows"))
    plain = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(plain)).otherwise(plain)
    placed = staged(placed.withColumn("code", code), "repair-places")

    chunk = F.floor(F.col("place") / chunk_turns).cast("long").alias("chunk")
    codes = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"]), "")
    chunks = placed.groupBy("conv_id", chunk).agg(codes.alias("codes"))
    last = F.lead("chunk").over(Window.partitionBy("conv_id").orderBy("chunk")).isNull()
    edits = staged(cheapest_edits(chunks.withColumn("last", last)), "repair-edits")

    def faults(kind: str) -> Column:
        return F.count_if(F.col("fault") == kind).alias(kind)

    illegal = F.count_if(F.col("follows") & ~F.col("pair").isin("su", "ua", "au")).alias("illegal")
    numbers = placed.groupBy("conv_id", "turn").agg(*map(faults, ("blank", "duplicate", "truncated")), illegal)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    counts = numbers.groupBy("conv_id").agg(gaps, *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")])
    in_order = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda x: x["edits"]), "")
    audits = edits.groupBy("conv_id").agg(F.sum("cost").alias("cost"), F.translate(in_order, "UAua", "IIRR").alias("audit"))
    found = counts.join(audits, "conv_id")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        found = ids.join(found, "conv_id", "full")
    numeric = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = found.select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numeric], F.coalesce("audit", F.lit("")).alias("audit"))

    # One part for each turn, with what is inserted before it; inserts at the very end have a part of their own.
    parts = F.posexplode(F.regexp_extract_all("edits", F.lit("[UA]*[DKua]|[UA]+$"), F.lit(0))).alias("i", "edit")
    edited = edits.select("conv_id", "chunk", parts).select("conv_id", (F.col("chunk") * chunk_turns + F.col("i")).alias("place"), "edit").filter("edit != 'D'")
    edited = edited.join(placed.select("conv_id", "place", "row"), ["conv_id", "place"], "left")
    letters = F.filter(F.split("edit", ""), lambda x: ~x.isin("", "D"))
    pieces = edited.select("conv_id", "place", "row", F.posexplode(letters).alias("j", "letter"))
    role_of = {"u": "user", "a": "assistant", "U": "user", "A": "assistant"}
    new_role = F.create_map(*[F.lit(x) for named in role_of.items() for x in named])[F.col("letter")]
    inserted = pieces.filter("letter in ('U', 'A')").select("conv_id", "place", "j", new_role.alias("role"), F.lit("").alias("text"))
    stay = pieces.filter("letter in ('K', 'u', 'a')").join(rows.select("row", F.col("role").alias("old"), "text"), "row")
    stay = stay.select("conv_id", "place", "j", F.coalesce(new_role, "old").alias("role"), "text")
    repaired = stay.unionByName(inserted).select("conv_id", F.struct("place", "j").alias("place"), "role", "text")
    return Repair(found, repaired)
