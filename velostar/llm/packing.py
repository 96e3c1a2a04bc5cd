"""Best-fit packing of documents into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces that are packed together; a task holds no more than these and the open bins.
BLOCK = 100_000

PIECES = "array<struct<id: long, start: long, length: long>>"


def sequence_cost(capacity: int, fixed: int, attention: int) -> float:
    """What a sequence costs, in tokens: a fixed share, its length, and attention growing with the square."""
    return fixed + capacity + capacity * capacity / attention


class Packer:
    """Packs pieces, longest first, each into the open bin that it fills best.

    If none has room, the bin size is opened whose cost is least for each
    token it can expect to hold: the piece and what is still to come.  In the
    end each bin shrinks to the smallest permitted length that holds its
    contents.
    """

    def __init__(self, capacities: Sequence[int], fixed: int, attention: int) -> None:
        self.costs = [(c, sequence_cost(c, fixed, attention)) for c in sorted(capacities)]

    def pack(self, pieces: list[tuple[int, int, int | None]]) -> Iterator[tuple[int, int, list]]:
        """``pieces`` are ``(length, start, id)``; gives ``(capacity, used, pieces)``."""
        left = sum(p[0] for p in pieces)
        room: list[tuple[int, int]] = []  # free tokens and number of each open bin
        bins: list[tuple[int, list]] = []
        for piece in sorted(pieces, key=lambda p: (-p[0], p[2] is None, p[2] or 0, p[1])):
            length = piece[0]
            at = bisect_left(room, (length, -1))
            if at < len(room):
                free, number = room.pop(at)
            else:
                fitting = [(cost / min(c, left), c) for c, cost in self.costs if c >= length]
                free, number = min(fitting)[1], len(bins)
                bins.append((free, []))
            bins[number][1].append(piece)
            left -= length
            if free > length:
                insort(room, (free - length, number))
        for _, content in bins:
            used = sum(p[0] for p in content)
            yield next(c for c, _ in self.costs if c >= used), used, content


def pack_documents(
    docs: DataFrame,
    length: Column,
    id_col: str = "doc_id",
    capacities: Sequence[int] = (2048, 4096, 8192, 16384),
    fixed: int = 64,
    attention: int = 65536,
    measure: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """One row per training sequence: ``bin_id, capacity, used, pieces``.

    ``length`` gives a document's tokens, or with ``measure`` what that
    function counts them from, say the text; counting and packing then share
    one Python worker, where two operators one after another would take two.

    A document longer than the largest capacity is cut into pieces of that
    length and a rest, so nothing is dropped; a piece names its document, its
    first token and its length.
    Every token of every row lies in exactly one piece.  Documents with a
    null or zero length take no room and are in no sequence; repeated rows
    are packed each; a null id stays null in its pieces.

    Each task packs the rows of its own partition, in blocks of 100,000
    pieces, so nothing is shuffled and no task holds more than a block.
    """
    largest = max(capacities)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, waiting = Packer(capacities, fixed, attention), []
        schema = pa.schema(
            [
                ("capacity", pa.int64()),
                ("used", pa.int64()),
                ("pieces", pa.list_(pa.struct([("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())]))),
            ]
        )

        def packed(pieces: list) -> pa.RecordBatch:
            rows = [
                {"capacity": c, "used": used, "pieces": [{"id": i, "start": s, "length": n} for n, s, i in content]}
                for c, used, content in packer.pack(pieces)
            ]
            return pa.RecordBatch.from_pylist(rows, schema)

        for batch in batches:
            lengths = batch.column(1) if measure is None else measure(batch.column(1))
            for i, n in zip(batch.column(0).to_pylist(), lengths.to_pylist(), strict=True):
                for start in range(0, n, largest):
                    waiting.append((min(largest, n - start), start, i))
                    if len(waiting) == BLOCK:
                        yield packed(waiting)
                        waiting = []
        if waiting:
            yield packed(waiting)

    if measure is None:
        length = F.coalesce(length, F.lit(0)).cast("long")
    rows = docs.select(F.col(id_col).cast("long"), length.alias("length"))
    bins = rows.mapInArrow(pack, f"capacity long, used long, pieces {PIECES}")
    return bins.select(F.monotonically_increasing_id().alias("bin_id"), "capacity", "used", "pieces")
