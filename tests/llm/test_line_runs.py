import random

from tests.llm.texts import sentence
from velostar.llm.line_runs import without_repeated_lines


def brute_force(rows, least_words):
    """Deletes, for each text, the merged runs of lines that an earlier place has too."""
    texts = {i: t.split("\n") for i, t in sorted(rows) if t is not None}
    out = {i: t for i, t in rows}
    for i, lines in texts.items():
        spans = []
        for p in range(len(lines)):
            longest = 0
            for j, other in texts.items():
                for q in range(len(other)):
                    if (j, q) < (i, p):
                        n = 0
                        while p + n < len(lines) and q + n < len(other) and lines[p + n] == other[q + n]:
                            n += 1
                        longest = max(longest, n)
            if longest and spans and p < spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], p + longest)
            elif longest:
                spans.append([p, p + longest])
        gone = {p for a, b in spans if sum(len(x.split()) for x in lines[a:b]) >= least_words for p in range(a, b)}
        out[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    return out


def test_matches_brute_force(spark):
    rng = random.Random(3)
    pool = [sentence(rng, rng.choice([1, 2, 6])) for _ in range(14)] + [""]
    rows = [(i, "\n".join(rng.choice(pool) if rng.random() < 0.5 else sentence(rng, 4) for _ in range(rng.randint(1, 12)))) for i in range(25)]
    long = [sentence(rng, 3) for _ in range(21)]
    rows += [(40, "\n".join(long)), (41, "\n".join(["New."] + long[2:15])), (42, "\n".join(long)), (43, None), (44, ""), (45, "a a a a a\na a a a a\na a a a a")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, line string")
    got = without_repeated_lines(docs, least_words=5)
    assert got.columns == ["doc_id", "text", "line", "n_lines_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(rows, 5)


def test_null_ids_and_no_rows(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(None, text), (2, text), (1, text), (1, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.text, r.n_lines_removed) for r in without_repeated_lines(docs).collect())
    assert got == [(0, text, 0), (1, text, 0), (1, text, 0), (2, "", 1)]
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_short_boilerplate_goes_and_single_words_stay(spark):
    shared = ["All rights reserved.", "And.", "版权所有，不得转载。", "是的。", "สงวนลิขสิทธิ์ทั้งหมด", "และ"]
    texts = ["\n".join(f"{x}\nOnly {i} has line {k}." for k, x in enumerate(shared)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text.split("\n") for r in without_repeated_lines(docs).collect()}
    assert got[0] == texts[0].split("\n")
    for i in range(1, 20):
        assert got[i] == [x for x in texts[i].split("\n") if x not in shared[::2]]
