"""Benchmark decontamination: find documents that hold test passages, in any order of their parts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.words import NOT_ALPHANUMERIC, WordHasher, run_hashes, text_bytes

TILES = "array<struct<test_word: int, doc_word: int, n_words: int>>"
RESULT = f"doc_id long, item_id long, coverage double, tiles {TILES}"
# Characters of tests that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 32_000_000


def _common(test: np.ndarray, doc: np.ndarray, free_test: np.ndarray, free_doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of free runs of ``length`` words whose Karp-Rabin hashes occur on both sides, and the test's hashes."""

    def runs(words: np.ndarray, free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate(([0], np.cumsum(~free)))
        at = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return at, run_hashes(words, length)[at]

    a, ha = runs(test, free_test)
    b, hb = runs(doc, free_doc)
    in_doc = np.isin(ha, hb)
    return a[in_doc], b[np.isin(hb, ha[in_doc])], ha[in_doc]


def string_tiles(test: np.ndarray, doc: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: the longest common run of free words is marked first, then the next longest.

    A longer common run holds all shorter ones, so the greatest length that
    still has a match is found by halving.  Tiles never overlap on either
    side; of equal ones the first is marked.
    """
    free_test, free_doc, tiles = np.ones(len(test), bool), np.ones(len(doc), bool), []
    longest = min(len(test), len(doc))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if len(_common(test, doc, free_test, free_doc, middle)[0]):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < shortest:
            break
        a, b, _ = _common(test, doc, free_test, free_doc, longest)
        for i in a.tolist():
            if not free_test[i : i + longest].all():
                continue
            for j in b.tolist():
                if free_doc[j : j + longest].all() and (test[i : i + longest] == doc[j : j + longest]).all():
                    free_test[i : i + longest] = free_doc[j : j + longest] = False
                    tiles.append((i, j, longest))
                    break
        longest -= 1
    return sorted(tiles)


def contaminated(
    docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", test_id_col: str = "item_id", test_text_col: str = "text",
    shortest: int = 5, coverage: float = 0.6,
) -> DataFrame:
    """``id_col, test_id_col, coverage, tiles`` for each document and test passage that it holds.

    Words are runs of letters and digits, A-Z taken as a-z.  A document holds
    a test if common runs of at least ``shortest`` words, none used twice,
    cover at least the share ``coverage`` of the test's words, in any order.
    Tests of fewer than ``shortest`` words are too short to be told from
    chance and are never found; nor are null texts.  Documents that repeat or
    have a null id are each reported under the id they have.  Tests with a
    null id are found like others; repeated tests are each reported.

    The tests are searched for in blocks of bounded size, each sent to all
    tasks for one pass over the documents; documents are never shuffled.
    """
    tests = tests.select(F.col(test_id_col).cast("long").alias("id"), F.col(test_text_col).cast("string").alias("text")).filter("text is not null")
    found, block, size = [], [], 0
    for row in tests.toLocalIterator(prefetchPartitions=True):
        block.append((row.id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARACTERS:
            found.append(_search(docs, block, id_col, text_col, shortest, coverage))
            block, size = [], 0
    if block or not found:
        found.append(_search(docs, block, id_col, text_col, shortest, coverage))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result.select(F.col("doc_id").alias(id_col), F.col("item_id").alias(test_id_col), "coverage", "tiles")


def _search(docs: DataFrame, tests: list[tuple[int | None, str]], id_col: str, text_col: str, shortest: int, coverage: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        items = hasher(*text_bytes(pa.array([t for _, t in tests], pa.string())))
        starts = np.flatnonzero(np.repeat(items.bounds[1:], np.diff(items.bounds)) - np.arange(len(items.hashes)) >= shortest)
        seeds = run_hashes(items.hashes, shortest)[starts]
        order = np.argsort(seeds, kind="stable")
        seeds, starts = seeds[order], starts[order]
        item_of = np.searchsorted(items.bounds, starts, "right") - 1
        maybe = np.zeros(1 << 22, bool)
        maybe[seeds & np.uint64(0x3FFFFF)] = True
        schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(pa.struct([(n, pa.int32()) for n in ("test_word", "doc_word", "n_words")])))])
        for batch in batches:
            words = hasher(*text_bytes(batch.column(1)))
            runs = run_hashes(words.hashes, shortest)
            at = np.flatnonzero(maybe[runs & np.uint64(0x3FFFFF)])
            at = at[np.isin(runs[at], seeds)]
            doc_of = np.searchsorted(words.bounds, at, "right") - 1
            inside = at + shortest <= words.bounds[doc_of + 1]
            at, doc_of = at[inside], doc_of[inside]
            rows = []
            for d in np.unique(doc_of).tolist():
                mine = at[doc_of == d] if len(at) < 64 else at[np.searchsorted(doc_of, d) : np.searchsorted(doc_of, d, "right")]
                # Only words within shared seeds can lie in a tile; the rest of the document is cut away.
                near = np.unique(mine[:, None] + np.arange(shortest))
                cuts = np.flatnonzero(np.diff(near) > 1) + 1
                kept, places = np.insert(words.hashes[near], cuts, 0), np.insert(near - words.bounds[d], cuts, -1)
                hashes = np.unique(runs[mine])
                lo, hi = np.searchsorted(seeds, hashes), np.searchsorted(seeds, hashes, "right")
                shared = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi, strict=True)])
                for t in np.unique(item_of[shared]).tolist():
                    test = items.hashes[items.bounds[t] : items.bounds[t + 1]]
                    reach = np.unique(starts[shared[item_of[shared] == t]][:, None] + np.arange(shortest))
                    if len(reach) < coverage * len(test):
                        continue
                    tiles = string_tiles(test, kept, shortest)
                    share = sum(n for _, _, n in tiles) / len(test)
                    if share >= coverage:
                        spans = [{"test_word": i, "doc_word": int(places[j]), "n_words": n} for i, j, n in tiles]
                        rows.append({"doc_id": batch.column(0)[d].as_py(), "item_id": tests[t][0], "coverage": share, "tiles": spans})
            yield pa.RecordBatch.from_pylist(rows, schema)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(search, RESULT)
