"""The quality rules on made-up texts."""

import random

from pyspark.sql import functions as F

from velostar.llm import quality


def made_up_text(rng: random.Random, good: bool) -> str:
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(8, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(w + "$$" for w in words) if rng.random() < 0.5 else " ".join(words[:2] * len(words))


def test_rules_find_held_out_junk(spark):
    rng = random.Random(4)
    rows = [(i, made_up_text(rng, i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    table = spark.createDataFrame(rows, "id int, text string, label int")
    model = quality.fit(table.filter("id < 600"), F.col("label"))
    scored = quality.score(table.filter("id >= 600"), model).collect()
    assert sum((r.score >= 0.5) == (r.label == 1) for r in scored) >= 0.97 * len(scored)
    assert 0 < len(model.rules) < 60 and all(" and " in rule or "<=" in rule or ">" in rule for rule, _ in model.described())


def test_paths_of_a_tree_become_rules():
    tree = """DecisionTreeRegressionModel: depth=2
  If (feature 0 <= 3.0)
   If (feature 0 <= 1.5)
    Predict: 1.0
   Else (feature 0 > 1.5)
    Predict: 0.0
  Else (feature 0 > 3.0)
   Predict: 0.5
"""
    low, high = (0, False, 3.0), (0, True, 3.0)
    assert quality.tree_rules(tree) == {(low,), (high,), ((0, False, 1.5),), ((0, False, 3.0), (0, True, 1.5))}


def test_odd_texts_and_labels(spark):
    rows = [(1, None, 1), (1, "", None), (2, "a b " * 200_000, 0), (2, "a b " * 200_000, 0), (None, "\n\n!", 7)]
    table = spark.createDataFrame(rows, "doc_id int, text string, label int").selectExpr("*", "'x' as score", "1 as s")
    model = quality.fit(table, F.col("label"))
    scored = quality.score(table, model)
    assert scored.columns == ["doc_id", "text", "label", "s", "score"]
    assert scored.count() == 5 and all(0 <= r.score <= 1 for r in scored.select("score").collect())
    assert {r.score for r in quality.score(table, quality.fit(table.limit(0), F.col("label"))).collect()} == {0.5}
    assert quality.score(table.limit(0), model).count() == 0
    assert quality.score(table, quality.fit(table.filter("label = 0"), F.col("label"))).first().score < 0.3
