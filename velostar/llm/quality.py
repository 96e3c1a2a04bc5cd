"""Quality scores: a sparse ensemble of readable rules over statistics of a text."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.staging import staged

# One condition of a rule: number of the statistic, whether it must be above the limit, and the limit.
Condition = tuple[int, bool, float]
Rule = tuple[Condition, ...]


class RuleModel(NamedTuple):
    """A text's log-odds of good quality are ``bias`` plus the weights of all rules that it meets."""

    bias: float
    rules: dict[Rule, float]

    def described(self) -> list[tuple[str, float]]:
        """Each rule in words with its weight, the strongest first."""
        text = {" and ".join(f"{STATISTICS[i]} {'>' if above else '<='} {limit:.4g}" for i, above, limit in rule): w for rule, w in self.rules.items()}
        return sorted(text.items(), key=lambda x: -abs(x[1]))


STATISTICS = [
    "characters", "characters a word", "share of marks and digits", "share of digits", "share of usual punctuation",
    "share of capitals", "share of different words", "share of different marks", "lines a word",
]


def text_statistics(text: Column) -> Column:
    """The statistics that rules look at, as an array in the order of ``STATISTICS``.

    Words are separated by blanks.  A null text counts as an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(
        F.length(text).alias("chars"), F.split(text, " ").alias("words"), F.regexp_replace(text, r"[\p{L}\s]+", "").alias("marks"),
        F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"), F.size(F.split(text, "\n")).alias("lines"),
    )

    def share(part: Column, whole: Column) -> Column:
        return (part / F.greatest(whole, F.lit(1))).cast("double")

    def values(p: Column) -> Column:
        chars, marks, words = p["chars"], p["marks"], F.size(p["words"])
        return F.array(
            chars.cast("double"), share(chars, words), share(F.length(marks), chars), share(F.length(F.regexp_replace(marks, "[^0-9]+", "")), chars),
            share(F.length(F.regexp_replace(marks, r"""[^.,;:?'"()-]+""", "")), chars), share(p["capitals"], chars),
            share(F.size(F.array_distinct(p["words"])), words), share(F.size(F.array_distinct(F.split(marks, ""))), F.length(marks)), share(p["lines"], words),
        )

    return _bound(parts, values)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once and not wherever it is used."""
    return F.transform(F.array(value), use)[0]


def tree_rules(tree: str) -> set[Rule]:
    """All paths from the root of a tree, given as Spark describes it, to its other nodes."""
    path: list[Condition] = []
    rules = set()
    for line in tree.splitlines():
        found = re.match(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            del path[next((i for i, (d, _) in enumerate(path) if d >= depth), len(path)) :]
            path.append((depth, (int(found[2]), found[3] == ">", float(found[4]))))
            rules.add(_shortest(c for _, c in path))
    return rules


def _shortest(conditions: Iterable[Condition]) -> Rule:
    """The conditions without those that another one implies."""
    limits: dict[tuple[int, bool], float] = {}
    for i, above, limit in conditions:
        limits[i, above] = (max if above else min)(limit, limits.get((i, above), limit))
    return tuple(sorted((i, above, limit) for (i, above), limit in limits.items()))


def _meets(rule: Rule, values: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [values[i] > limit if above else values[i] <= limit for i, above, limit in rule])


def fit(labelled: DataFrame, label: Column, text_col: str = "text", trees: int = 12, depth: int = 3, l1: float = 0.001) -> RuleModel:
    """Learn from labelled texts, a sample that the caller has bounded; ``label`` is 1 for good ones.

    Boosted trees of ``depth`` conditions propose rules: every path from a
    root.  Logistic regression with the lasso penalty ``l1`` then weighs
    them and drops most.  Labels other than 0 and 1 are left out.  With
    labels of one kind only, the model gives every text a score near that
    kind; with none, 0.5.
    """
    known = labelled.select(label.cast("double").alias("label"), text_statistics(F.col(text_col)).alias("s")).filter("label in (0, 1)")
    known = staged(known, "quality-statistics")
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(counts) < 2:
        return RuleModel(0.0 if not counts else 5.0 if 1.0 in counts else -5.0, {})
    values = [F.col("s")[i] for i in range(len(STATISTICS))]
    data = VectorAssembler(inputCols=[f"s{i}" for i in range(len(values))], outputCol="features").transform(known.select("label", *[v.alias(f"s{i}") for i, v in enumerate(values)]))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, seed=7).fit(data)
    rules = sorted(set().union(*[tree_rules(t.toDebugString) for t in model.trees]))
    if not rules:
        return RuleModel(0.0, {})
    met = known.select("label", *[_meets(r, values).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    met = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(met).select("label", "features")
    met = staged(met.coalesce(4), "quality-rules")
    weighed = LogisticRegression(elasticNetParam=1.0, regParam=l1, maxIter=60, standardization=False).fit(met)
    return RuleModel(float(weighed.intercept), {r: float(w) for r, w in zip(rules, weighed.coefficients.toArray(), strict=True) if w})


def score(docs: DataFrame, model: RuleModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1: how likely each whole text is of good quality.

    The rules are plain column expressions.  All columns and rows are kept;
    ``score_col`` replaces a column of that name.  A null or empty text is
    scored by its statistics, which are all about 0.
    """
    columns = [c for c in docs.columns if c.lower() != score_col.lower()]

    def chance(values: Column) -> Column:
        odds = [F.when(_meets(r, [values[i] for i in range(len(STATISTICS))]), w).otherwise(0.0) for r, w in model.rules.items()]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, odds, F.lit(model.bias))))

    return docs.select(*columns, _bound(text_statistics(F.col(text_col)), chance).alias(score_col))
