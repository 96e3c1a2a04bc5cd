"""Toxicity scores: logistic regression on hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.llm.words import NOT_ALPHANUMERIC, WordHasher, parts_of, run_hashes, text_bytes

FEATURES = "order long, label int, features array<int>"


class Model(NamedTuple):
    """Sorted feature numbers with their weights; only features with a weight other than 0 are kept."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def text_features(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature numbers of all words, word pairs and pairs with one word between, as two arrays."""
    found = hasher(*text_bytes(texts))
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    grams = [(text, found.hashes)]
    if len(text) > 1:
        same = text[1:] == text[:-1]
        grams.append((text[1:][same], run_hashes(found.hashes, 2)[same]))
    if len(text) > 2:
        same = text[2:] == text[:-2]
        grams.append((text[2:][same], (found.hashes[:-2] * np.uint64(3) + found.hashes[2:])[same]))
    return np.concatenate([g[0] for g in grams]), np.concatenate([(g[1] * np.uint64(0x9FB21C651E98DF25) >> np.uint64(33)).astype(np.int32) for g in grams])


def _usual(parts: list[np.ndarray], least: int, ranges: int = 16) -> np.ndarray:
    """The sorted numbers, below 2^31, that occur at least ``least`` times in all ``parts``.

    Numbers are counted range by range, so no second copy of all is needed.
    """
    width, found = 2**31 // ranges, []
    for low in range(0, 2**31, width):
        numbers, counts = np.unique(np.concatenate([p[(p >= low) & (p <= low + width - 1)] for p in parts]), return_counts=True)
        found.append(numbers[counts >= least])
    return np.concatenate(found)


class Ftrl:
    """Follow-the-regularised-leader with per-coordinate rates (McMahan et al., 2013)."""

    def __init__(self, size: int, alpha: float, beta: float, l1: float, l2: float) -> None:
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.maximum(np.abs(z) - self.l1, 0.0)
        return -np.sign(z) * pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = 1 / (1 + math.exp(-max(min(float(w.sum()), 35.0), -35.0))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", rows: int = 20_000) -> DataFrame:
    """``docs`` with their ``label_col``: all labelled ones, or about ``rows`` of them, chosen by a hash of the id.

    ``labels`` has the two columns; rows with a null in either are left out.
    """
    labels = labels.select(id_col, label_col).dropna()
    share = min(1.0, rows / max(1, labels.count())) * 1_000_000
    chosen = labels.filter(F.pmod(F.xxhash64(id_col, F.lit(7)), F.lit(1_000_000)) < F.lit(share))
    return docs.drop(label_col).join(F.broadcast(chosen), id_col)


def fit(
    labelled: DataFrame, label: Column, order: Column, text_col: str = "text", passes: int = 8, least_texts: int = 5,
    alpha: float = 3.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0,
) -> Model:
    """Learn from labelled texts, a bounded sample of them that one task can hold.

    ``label`` is 1 for toxic texts, ``order`` fixes the order in which they
    are learned.  A text counts each of its features once; features of fewer
    than ``least_texts`` texts are left out.  With no texts the model gives
    every text 0.5.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        for batch in (rows for whole in batches for rows in parts_of(whole, 2)):
            text, feature = text_features(hasher, batch.column(2))
            each = np.unique(text.astype(np.int64) << 32 | feature)
            ends = np.searchsorted(each, np.arange(len(batch) + 1, dtype=np.int64) << 32).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array((each & 0x7FFFFFFF).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["order", "label", "features"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels, parts, sizes = [], [], []
        for batch in batches:
            labels += batch.column(1).to_pylist()
            parts.append(batch.column(2).flatten().to_numpy())
            sizes.append(np.diff(batch.column(2).offsets.to_numpy()))
        if not labels:
            return
        known = _usual(parts, least_texts)
        # The last coordinate is the bias, on for every text.
        rows = []
        for features, lengths in zip(parts, sizes, strict=True):
            for a, b in pairwise(np.cumsum([0, *lengths]).tolist()):
                place = np.searchsorted(known, features[a:b])
                usual = known[np.minimum(place, len(known) - 1)] == features[a:b] if len(known) else np.zeros(b - a, bool)
                rows.append(np.append(place[usual], len(known)).astype(np.int32))
        del features, parts
        learner = Ftrl(len(known) + 1, alpha, beta, l1, l2)
        for _ in range(passes):
            for row, y in zip(rows, labels, strict=True):
                learner.learn(row, y)
        weights = learner.weights(slice(None))
        used = np.flatnonzero(weights[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known[used], -1), pa.int32()), pa.array(np.append(weights[used], weights[-1]))], ["feature", "weight"])

    rows = labelled.select(order.cast("long").alias("order"), label.cast("int").alias("label"), F.col(text_col))
    features = rows.filter("label is not null").mapInArrow(extract, FEATURES)
    learned = features.repartition(1).sortWithinPartitions("order", "label").mapInArrow(train, "feature int, weight double").toArrow()
    numbers, weights = learned.column(0).to_numpy(), learned.column(1).to_numpy()
    return Model(float(weights[numbers < 0].sum()), numbers[numbers >= 0], weights[numbers >= 0])


def score(docs: DataFrame, model: Model, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1: how likely each whole text is toxic.

    A null or empty text gets the score of a text without any known feature.
    All columns and rows are kept; ``score_col`` replaces a column of that name.
    """

    def chances(hasher: WordHasher, maybe: np.ndarray, texts: pa.Array) -> np.ndarray:
        text, feature = text_features(hasher, texts)
        text, feature = (x[maybe[feature & 0xFFFFF]] for x in (text, feature))
        each = np.unique(text.astype(np.int64) << 32 | feature)
        text, feature = each >> 32, each & 0x7FFFFFFF
        place = np.minimum(np.searchsorted(model.features, feature), max(len(model.features) - 1, 0))
        hit = model.features[place] == feature if len(model.features) else np.zeros(0, bool)
        total = np.bincount(text[hit], model.weights[place[hit]], len(texts)) if hit.any() else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(total + model.bias, -35, 35)))

    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        maybe = np.zeros(1 << 20, bool)
        maybe[model.features & 0xFFFFF] = True
        for whole in batches:
            texts = pa.RecordBatch.from_arrays([whole], ["text"])
            yield pa.array(np.concatenate([chances(hasher, maybe, rows.column(0)) for rows in parts_of(texts, 0)] or [np.zeros(0)]))

    return docs.withColumn(score_col, F.arrow_udf(rate, "double")(F.col(text_col)))
