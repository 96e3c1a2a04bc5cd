"""Conversation trie and repair against brute force.  All turns are made up for the tests."""

import heapq
import itertools
import random
import re

import numpy as np
import pytest

from velostar.llm import conversation_trie
from velostar.llm.conversation_repair import repair_conversations
from velostar.llm.conversation_trie import node_slots, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def made_up_conversations(seed: int, convs: int = 40) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for c in range(convs):
        for t in range(rng.choice([1, 2, 3, 4, 6, 9, 25])):
            role = rng.choice(["user", "assistant"] if t else ["system", "user", "tool", None])
            rows.append((c * 3, t, role, rng.choice(["Hi.", "Yes!", "é", "Hm", "", None]) if t > 1 else "Hi."))
    return rows


def brute_nodes(rows: list[tuple], ids: set[int]) -> dict:
    said: dict[int, list] = {i: [] for i in ids}
    for c, _, role, text in sorted(rows, key=lambda r: r[:2]):
        said.setdefault(c, []).append((role or "", text or ""))
    members: dict[tuple, list] = {}
    for c, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    result = {}
    for opening, convs in members.items():
        inside = [o for o in members if o[: len(opening)] == opening]
        leaves = [o for o in inside if not any(len(p) == len(o) + 1 and p[:-1] == o for p in inside)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1]) for o in inside if o)
        children = [o for o in inside if len(o) == len(opening) + 1]
        parent = min(members[opening[:-1]]) if opening else None
        result[min(convs), len(opening)] = (parent, len(convs), len(children), len(leaves), saved)
    return result


@pytest.mark.parametrize("shard_rows", [1, 7, 1000])
def test_trie_matches_brute_force(spark, shard_rows, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BUSY_CHILDREN", 3)
    rows = made_up_conversations(1)
    extra = spark.createDataFrame([(999,), (0,), (None,)], "conv_id long")
    trie = prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), extra, shard_rows)
    nodes = trie.nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes}
    assert len(nodes) == len(found)
    assert found == brute_nodes(rows, {999})
    assert sorted(r.conv_id for r in trie.ends.collect()) == sorted({r[0] for r in rows} | {999})


def test_trie_of_odd_rows(spark):
    rows = [(1, None, "user", "a"), (1, 1, None, None), (1, 1, None, None), (None, 1, "user", "x")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "2 as node_a")
    assert prefix_trie(table).nodes.count() == 4
    assert prefix_trie(table.limit(0)).nodes.count() == 0


def test_slots_are_minimal_and_survive_equal_hashes():
    # With the first seed, both digests have the hash value 0x9FB21C651E98DF25.
    a = np.array([0x9FB21C651E98DF25, 0, 0], np.uint64).view(np.int64)
    b = np.array([0, 1, 1], np.int64)
    values, slots, seed = node_slots(a, b)
    assert len(values) == 2 and set(slots) == {0, 1} and slots[1] == slots[2] and seed > 0


def brute_repair(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """The cheapest edits by a search over all of them, cheapest and alphabetically first ones first."""
    seen, turns = set(), []
    for role, text in rows:
        end = text.strip()[-1:]
        must = not end or (role, text) in seen
        seen.add((role, text))
        turns.append((role, text, must, 0 if end in ".!?" else 5))
    heap, done = [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, i, roles, out = heapq.heappop(heap)
        if (i, len(roles) and roles[-1], audit) in done:
            continue
        done.add((i, len(roles) and roles[-1], audit))
        if i == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            return cost, audit, out
        if not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        if i < len(turns):
            role, text, must, extra = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, out))
            if not must:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, roles + (role[:1] or "-"), [*out, (role, text)]))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, roles + new[0], [*out, (new, text)]))
        if cost < 5 * len(turns) + 10:
            for new in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, audit + "I", i, roles + new[0], [*out, (new, "")]))
    raise AssertionError("no repair found")


@pytest.mark.parametrize("chunk_turns", [1, 2, 4096])
def test_repair_matches_brute_force(spark, chunk_turns):
    rng, rows = random.Random(2), []
    for c in range(120):
        for t in range(rng.randint(0, 6)):
            rows.append((c, t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["One.", f"No {t}.", f"Yes {t}!", "cut", " \n", f"{t}? "])))
    ids = spark.range(120).withColumnRenamed("id", "conv_id")
    repair = repair_conversations(spark.createDataFrame(rows, TURNS).repartition(7), ids, chunk_turns)
    found = {r.conv_id: (r.cost, r.audit) for r in repair.conversations.collect()}
    turns: dict[int, list] = {c: [] for c in range(120)}
    for r in repair.turns.orderBy("conv_id", "place").collect():
        turns[r.conv_id].append((r.role, r.text))
    groups = {c: [r[2:] for r in g] for c, g in itertools.groupby(rows, key=lambda r: r[0])}
    assert len(found) == 120
    for c in range(120):
        cost, audit, out = brute_repair(groups.get(c, []))
        assert (found[c], turns[c]) == ((cost, audit), out), groups.get(c)


def test_chunks_of_a_long_conversation_agree_with_one_search(spark):
    rng = random.Random(3)
    rows = [(5, t, rng.choice(["user", "assistant"]), f"{t}{rng.choice('.!,')}") for t in range(900)]
    table = spark.createDataFrame(rows, TURNS)
    whole, cut = (repair_conversations(table, chunk_turns=n).conversations.first() for n in (4096, 16))
    assert whole == cut and len(whole.audit) >= 900


def test_faults_of_odd_rows(spark):
    rows = [(1, None, "user", "a."), (1, 3, None, None), (1, 7, "user", "a."), (1, 7, "user", "b"), (None, 1, "user", "x.")]
    table = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as place", "2 as row", "'x' as said")
    r = repair_conversations(table).conversations.first()
    assert (r.conv_id, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) == (1, 3, 1, 1, 1, 3)
    assert repair_conversations(table.limit(0)).conversations.count() == 0
