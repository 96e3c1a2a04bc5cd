"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Letters of three characters fit one 63-bit number.
_BITS = 21
# Characters counted at once; longer texts are counted in parts.
_PART = 1 << 18


class Profiles(NamedTuple):
    """``ranks[i, j]``: the rank of n-gram ``grams[i]`` in language ``j``, or the profile size if it isn't in it."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray


def _letters() -> np.ndarray:
    """For each code point its lower-case letter's code point, or 0."""
    folded = np.zeros(0x110000, np.int64)
    for c in range(0x110000):
        if (x := chr(c)).isalpha():
            low = x.lower()
            folded[c] = ord(low) if len(low) == 1 else c
    return folded


def gram_counts(letters: np.ndarray, text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct one- to three-letter runs of a text's words with their counts; 0 stands for a word's edge."""
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(0, len(text), _PART):
        code = letters[np.frombuffer(text[i : i + _PART].encode("utf-32-le", "surrogatepass"), np.uint32)]
        code = np.concatenate(([0], code[(code > 0) | np.append(code[1:] > 0, False)], [0]))
        two = code[:-1] << _BITS | code[1:]
        three = two[:-1] << _BITS | code[2:]
        # A run of three needs a letter in its middle, a run of two one at its end.
        grams = np.sort(np.concatenate((code[code > 0], two[(code[1:] > 0) & (code[:-1] > 0)], three[code[1:-1] > 0])))
        if len(grams):
            first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
            part, n = grams[first], np.diff(np.append(first, len(grams)))
            if len(found):
                found, place = np.unique(np.concatenate((found, part)), return_inverse=True)
                counts = np.bincount(place, np.concatenate((counts, n))).astype(np.int64)
            else:
                found, counts = part, n
    return found, counts


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = 400) -> Profiles:
    """Each language's ``size`` most frequent n-grams, counted over all texts whose language isn't null.

    Tasks add up the counts of their own texts first, so a common language
    sends no more rows than a rare one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        total: dict[str, pd.Series] = {}

        def add(lang: str, parts: list[pd.Series]) -> None:
            total[lang] = pd.concat([*parts, *([total[lang]] if lang in total else [])]).groupby(level=0).sum()

        for batch in batches:
            waiting: dict[str, list[pd.Series]] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                grams, n = gram_counts(letters, text.as_py())
                waiting.setdefault(lang, []).append(pd.Series(n, grams))
                if len(waiting[lang]) == 500:
                    add(lang, waiting.pop(lang))
            for lang, parts in waiting.items():
                add(lang, parts)
        for lang, counts in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(counts.index.to_numpy()), pa.array(counts.to_numpy())], ["lang", "gram", "n"])

    known = docs.select(F.col(text_col), F.col(lang_col)).dropna()
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1).filter(F.col("rank") < size)
    top = ranked.select("lang", "gram", "rank").toPandas()
    table = top.pivot(index="gram", columns="lang", values="rank").fillna(size).sort_index()
    return Profiles(list(table.columns), table.index.to_numpy(np.int64), table.to_numpy(np.int64).reshape(len(table), len(table.columns)))


def identify(docs: DataFrame, profiles: Profiles, text: Column, size: int = 400) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    A text's ``size`` most frequent n-grams are ranked, and each language's
    distance adds up how far out of place they are in its profile; an n-gram
    that the profile lacks counts as ``size`` places.  The nearest language
    wins, the first in the alphabet of equal ones.  ``score`` is 1 minus the
    share of the largest possible distance.  A null text, or one without
    letters, gives ``und`` and 0, as does a model without languages.
    """

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _letters()
        for texts in batches:
            names, scores = [], []
            for t in texts:
                grams, n = gram_counts(letters, t or "")
                if not len(grams) or not profiles.languages:
                    names.append("und")
                    scores.append(0.0)
                    continue
                grams = grams[np.lexsort((grams, -n))[:size]]
                place = np.minimum(np.searchsorted(profiles.grams, grams), len(profiles.grams) - 1)
                known = profiles.grams[place] == grams
                ranks, own = profiles.ranks[place[known]], np.flatnonzero(known)[:, None]
                away = np.where(ranks < size, np.abs(ranks - own), size).sum(axis=0) + size * int((~known).sum())
                best = int(away.argmin())
                names.append(profiles.languages[best])
                scores.append(1 - float(away[best]) / (size * len(grams)))
            yield pd.DataFrame({"lang": names, "score": scores})

    guess = F.pandas_udf(predict, "lang string, score double")
    return docs.withColumn("_guess", guess(text)).select(*docs.columns, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))
