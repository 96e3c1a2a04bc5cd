"""All names, numbers and addresses here are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from velostar.llm.personal_data import _known, personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return 10 <= len(digits) <= 15 if kind == "phone" else True


def brute_force(text):
    found = [(m.start(), i, m.end()) for i, (k, r) in enumerate(RULES.items()) for m in re.finditer(r, text or "") if valid(k, m[0])]
    return [sum(k == i for _, k, _ in found) for i in range(4)], ",".join(f"{list(RULES)[k]}:{a}:{b}" for a, k, b in sorted(found))


def made_texts():
    rng = random.Random(9)
    parts = ["a.b@c-d.example.com%x@y.z", "ann@host", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.002.003.255", "4111 1111-1111 1111", "4111111111111112", "+1 (988) 555-2485", "+44", "é😀", "7" * 30, "@", "x@y@z.q", "+1+22 333 444 5555", "version 4.0.", "tel (988) 555-2485"]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 9))) for _ in range(150)]
    texts += ["".join(rng.choice("0123456789 .-+()@ab") for _ in range(60)) for _ in range(150)]
    return [*texts, None, "", "é" * 9, "5" * 60_000, "a" * 60_000, "1.2.3.4 " * 700]


def test_certain_spans_match_brute_force(spark):
    rows = list(enumerate(made_texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, base string")
    got = {r.doc_id: r for r in personal_data(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        counts, spans = brute_force(text)
        r = got[i]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts, text
        assert r.base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text
        assert set(filter(None, spans.split(","))) <= set(r.spans.split(","))


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a@b.c"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.spans) for r in personal_data(docs).collect()) == [("1", ""), ("1", ""), ("None", "email:0:5")]
    assert personal_data(docs.limit(0)).count() == 0


def test_other_formats_are_found_and_ordinary_numbers_left(spark):
    rng = random.Random(4)

    def digits(n):
        return "".join(rng.choice("0123456789") for _ in range(n))

    wanted = [
        lambda: ("phone", f"(0{digits(2)}) {digits(7)}"), lambda: ("phone", f"0{digits(3)}/{digits(6)}"), lambda: ("email", f"ann{digits(2)} [at] host{digits(2)} [dot] org"),
        lambda: ("email", f"joe{digits(1)}(at)example(dot)com"), lambda: ("card", "4111.1111.1111.1111"),
    ]
    ordinary = [lambda: f"20{digits(2)}-01-1{digits(1)} 10", lambda: f"0{rng.randint(1, 9)}/11/20{digits(2)}", lambda: f"9{digits(7)}", lambda: "look at example.com", lambda: f"3.{digits(9)}"]
    rows, expected = [], {}
    for i in range(300):
        before = "é word " * rng.randint(0, 9)
        if i % 3 == 0:
            kind, value = rng.choice(wanted)()
            expected[i] = f"{kind}:{len(before)}:{len(before) + len(value)}"
        else:
            value = f"+1 ({digits(3)}) 555-{digits(4)}" if i % 3 == 1 else rng.choice(ordinary)()
            expected[i] = f"phone:{len(before)}:{len(before) + len(value)}" if i % 3 == 1 else ""
        rows.append((i, f"{before}{value} and more"))
    rows.append((900, "(030) 1234567 / 040 7654321"))
    rows.append((901, "030 1234567 040 7654321"))
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = [i for i in expected if i % 3 == 0 and got[i].spans == expected[i]]
    assert len(found) >= 90, [(rows[i][1][-40:], got[i].spans) for i in expected if i % 3 == 0 and i not in found][:9]
    assert [(rows[i][1], got[i].spans) for i in expected if i % 3 and got[i].spans != expected[i]] == []
    assert (got[0].n_phone, got[0].n_email) == (0, 0)
    assert got[900].spans == "phone:0:13,phone:16:27" and got[901].spans == "phone:0:11,phone:12:23"


def test_trees_learn_from_every_proposal(spark):
    n = 120_000
    ids = spark.range(n).select("id", F.xxhash64("id").alias("text_key"), (F.col("id") % 2 == 0).alias("own"), (F.col("id") % 2 == 1).alias("other"))
    proposals = ids.selectExpr("*", "1 AS kind", "'192.0.2.7' AS value", "' ' AS before", "' ' AS after", "false AS clear")
    counted = {r.label: r.n for r in _known(proposals).groupBy("label").agg(F.sum("n").alias("n")).collect()}
    # Each certain address counts as it is and in two other formats.
    assert counted == {0.0: n / 2, 1.0: n / 2 * 3}
