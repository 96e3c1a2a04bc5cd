"""Substring deduplication: passages that documents share, found by runs of sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.staging import staged
from velostar.llm.words import NOT_ALPHANUMERIC, WordHasher, parts_of, text_bytes

SPANS = "id long, text_key long, run long, start long, stop long, again boolean"
CLOSING = tuple(b"\"')]")


def sentence_starts(data: np.ndarray, starts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words begin a sentence.

    A sentence ends at a full stop, question or exclamation mark, with up to
    two closing quotes or brackets, before white space, and at a line's end.
    """
    begins = np.zeros(len(starts) + 1, bool)
    begins[bounds[:-1]] = True
    stops = np.flatnonzero((data == 46) | (data == 33) | (data == 63))
    after = stops + 1
    padded = np.append(data, np.full(3, 32, np.uint8))
    for _ in range(2):
        after += np.isin(padded[after], CLOSING)
    stops = stops[np.isin(padded[after], (9, 10, 13, 32))]
    begins[np.searchsorted(starts, np.concatenate((np.flatnonzero(data == 10), stops)))] = True
    return begins[:-1]


def sentence_runs(begins: np.ndarray, bounds: np.ndarray, sentences: int, words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and ends of all runs of whole sentences that are just long enough.

    A run has at least ``sentences`` sentences and ``words`` words, and no
    sentence could be left out at both its ends: it is the shortest from its
    first sentence on, or the shortest up to its last.  So every sentence of
    a longer repeated passage lies in a repeated run.
    """
    heads = np.flatnonzero(begins)
    edges = np.append(heads, len(begins))
    text_end = bounds[np.searchsorted(bounds, heads, "right")] if len(heads) else heads
    text_start = bounds[np.searchsorted(bounds, heads, "right") - 1] if len(heads) else heads
    i = np.arange(len(heads))
    last = np.maximum(np.searchsorted(edges, heads + words), i + sentences)
    ok = last < len(edges)
    ok[ok] &= edges[last[ok]] <= text_end[ok]
    forward = np.stack((heads[ok], edges[last[ok]]), axis=1)
    ends = edges[1:]
    first = np.minimum(np.searchsorted(edges, ends - words, "right") - 1, i + 1 - sentences)
    ok = first >= 0
    ok[ok] &= edges[first[ok]] >= text_start[ok]
    backward = np.stack((edges[first[ok]], ends[ok]), axis=1)
    runs = np.unique(np.concatenate((forward, backward)), axis=0)
    return runs[:, 0], runs[:, 1]


def _runs(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(NOT_ALPHANUMERIC)
        factor = np.uint64(0xD6E8FEB86659FD93)
        inverse = np.uint64(pow(int(factor), -1, 2**64))
        for batch in (part for whole in batches for part in parts_of(whole, 2)):
            data, offsets = text_bytes(batch.column(2))
            data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
            found = hasher(data, offsets)
            n = len(found.hashes)
            if not n:
                continue
            begins = sentence_starts(data, found.starts, found.bounds)
            a, b = sentence_runs(begins, found.bounds, sentences, words)
            # Running sums give the hash of any run of words.
            power = np.cumprod(np.full(n, factor))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(found.hashes * power)))
            run = (sums[b] - sums[a]) * np.cumprod(np.full(n, inverse))[a] + (b - a).astype(np.uint64)
            text = np.searchsorted(found.bounds, a, "right") - 1
            order = np.lexsort((a, run, text))
            again = np.zeros(len(a), bool)
            again[order[1:]] = (run[order[1:]] == run[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
            begin = offsets[text]
            columns = [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text))]
            columns += [pa.array(x) for x in (run.view(np.int64), found.starts[a] - begin, found.ends[b - 1] - begin, again)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_key", "run", "start", "stop", "again"])

    return docs.mapInArrow(spans, SPANS)


def without_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sentences: int = 2, words: int = 8
) -> DataFrame:
    """Remove passages that a document of a smaller id, or an earlier part of the text, has already.

    Every run of consecutive sentences, of at least ``sentences`` sentences
    and ``words`` words, is compared with all others by a hash of its words;
    white space and marks don't count.  Shorter runs recur by chance.  Only
    whole sentences go: where a passage was pasted into the middle of a
    sentence, that sentence stays.  Returns for each row
    ``id_col, text_col, n_removed, removed``: the remaining text, how many
    bytes went, and their ranges in the UTF-8 text.  A sentence's closing
    marks go with it.

    Null and short texts stay as they are.  Rows that share an id count as
    one document and keep what they share.  Rows with a null id keep their
    text and aren't compared.  Other columns are dropped.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    spans = staged(_runs(rows.filter("id is not null and text is not null"), sentences, words), "sentence-runs")
    once = spans.filter("not again")
    shared = once.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    # As a written table this side doesn't tie the other to its partitions, so Spark can split a passage that most documents hold.
    later = once.join(staged(shared.select("run", "first"), "shared-runs"), "run").filter("id > first")
    gone = later.select("id", "text_key", "start", "stop").unionByName(spans.filter("again").select("id", "text_key", "start", "stop"))
    ranges = gone.groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                merged: list[list[int]] = []
                data = (text.as_py() or "").encode() if ranges else b""
                for a, b in sorted((r["start"], r["stop"]) for r in ranges or []):
                    while b < len(data) and data[b] in NOT_ALPHANUMERIC:
                        b += 1
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                keep = [0, *(x for m in merged for x in m), len(data)]
                texts.append(b"".join(data[a:b] for a, b in zip(keep[::2], keep[1::2], strict=True)).decode() if merged else text.as_py())
                counts.append(sum(b - a for a, b in merged))
                removed.append([{"start": a, "stop": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, span)], ["id", "text", "n_removed", "removed"])

    joined = rows.join(ranges, ["id", "text_key"], "left").select("id", "text", "ranges")
    cleaned = joined.mapInArrow(cut, "id long, text string, n_removed long, removed array<struct<start: long, stop: long>>")
    return cleaned.select(F.col("id").alias(id_col), F.col("text").alias(text_col), "n_removed", "removed")
