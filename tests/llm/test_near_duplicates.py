import random
import re

import pyarrow as pa

from tests.llm.texts import edited, prose
from velostar.llm import near_duplicates
from velostar.llm.near_duplicates import near_duplicates as find
from velostar.llm.words import parts_of

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, percent, n=5):
    """Every pair compared on its full sets, then the smallest id reachable."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())
    low = {i: i for i in sets}

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                low[b] = a
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def made_rows():
    rng = random.Random(5)
    rows = [(i, prose(rng, rng.choice([3, 40, 150, 400]))) for i in range(40)]
    base = prose(rng, 200)
    rows += [(100 + i, edited(rng, base, rng.randint(0, 7))) for i in range(60)]
    chain = prose(rng, 300)  # neighbours are similar, the ends are not
    for i in range(12):
        rows.append((300 - i, chain))
        chain = edited(rng, chain, 4)
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "one two"), (404, "One  TWO"), (405, "É one two"), (406, "é one two")]
    return rows + [(500 + i, base.upper()) for i in range(5)]


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)  # so that buckets of this small table are compared in blocks
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find(docs, percent=80).collect()}
    assert got == brute_force(rows, 80)


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = "a b c d e f"
    docs = spark.createDataFrame([(None, text, None), (2, text, None), (2, text, None), (1, text, None)], SCHEMA)
    got = sorted(map(tuple, find(docs).collect()), key=str)
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (None, 2, None, True)]
    assert find(docs.limit(0)).count() == 0


def test_a_pair_is_given_though_an_earlier_band_agrees_in_its_bytes_only(spark):
    # All bytes of the signatures are equal; the first band's whole values differ, the second's don't.
    signs = spark.createDataFrame([(i, bytearray(20), [i, 7]) for i in (1, 2, 3)], "id long, signature binary, bands array<long>")
    members = spark.createDataFrame([(i, 1, 99) for i in (1, 2, 3)], "id long, band int, bucket long")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "id long, component long")
    texts = spark.createDataFrame([(i, "one and the same text") for i in (1, 2, 3)], "id long, text string")
    found = near_duplicates._across(members, signs, groups, texts, 80, 5, near_duplicates.least_matches(80, 1e-4, 20), 20)
    # One link brings 3 to the others; a second one would say nothing new.
    (link,) = found.collect()
    assert link.b == 3 and link.a in (1, 2)


def test_copies_just_below_the_threshold_stay_apart(spark):
    # Made-up copies of one text, each with other words in places of its own, so that no two are similar enough.
    words = [f"w{i}" for i in range(400)]
    rng = random.Random(6)
    rows = []
    for c in range(300):
        text = list(words)
        for i in rng.sample(range(400), 9):
            text[i] = f"x{c}-{i}"
        rows.append((c, " ".join(text), None))
    expected = brute_force([r[:2] for r in rows], 85)
    assert len({component for _, component, _ in expected.values()}) > 200
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in find(spark.createDataFrame(rows, SCHEMA), percent=85).collect()}
    assert got == expected


def test_parts_of_a_batch_follow_its_bytes():
    batch = pa.RecordBatch.from_arrays([pa.array(["aa", None, "b" * 50, "cc", "dd", "ee"])], ["text"])
    assert [p.column(0).to_pylist() for p in parts_of(batch, 0, most=5)] == [["aa", None], ["b" * 50], ["cc", "dd"], ["ee"]]
