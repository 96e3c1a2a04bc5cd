import numpy as np

from velostar.llm import vector_duplicates as module
from velostar.llm.vector_duplicates import vector_duplicates


def brute_force(rows, threshold):
    links = {i: set() for i, _, _ in rows}
    good = [(i, k, np.array(v, float)) for i, k, v in rows if k is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    for i, k, v in good:
        for j, m, w in good:
            if i != j and k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
    low = {i: i for i in links}
    for _ in links:
        low = {i: min([low[i], *(low[j] for j in links[i])]) for i in links}
    return {i: (len(links[i]), low[i]) for i in links}


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 16)  # so that a cell of this small table is compared in blocks
    rng = np.random.default_rng(4)
    rows = []
    for i in range(120):
        base = rng.normal(size=16)
        for _ in range(60 if i == 0 else 1 + i % 4):
            near = base + rng.normal(size=16) * rng.choice([0.0, 0.05, 0.12])
            rows.append((len(rows), i % 3, [float(x) for x in near.astype(np.float32)]))
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [nan] * 16, [inf] * 16, [1.0, 2.0]]
    rows += [(1000 + i, 0, v) for i, v in enumerate(odd)] + [(2000 + i, None, rows[0][2]) for i in range(2)]
    table = spark.createDataFrame([(v, i, k, "x") for i, k, v in rows], "embedding array<float>, vec_id long, label int, cell string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates(table, cell_rows=8, recall=0.999).collect()}
    want = brute_force(rows, 0.98)
    assert got.keys() == want.keys()
    found, there = (sum(n for n, _ in x.values()) for x in (got, want))
    assert 0.97 * there <= found <= there > 1000
    assert sum(got[i][1] == want[i][1] for i in want) >= 0.97 * len(want)
    assert all(got[i] == (0, i) for i in want if i >= 1000)


def test_no_rows(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vector_duplicates(table).count() == 0
