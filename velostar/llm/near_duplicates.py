"""Near-duplicate documents: banded MinHash candidates, checked in two steps.

1. Every text becomes its set of distinct word runs (shingles) and a MinHash
   signature.  Texts with equal sets form one class, so exact copies cost
   nothing later on.
2. Signatures are cut into bands; classes that agree on a band share a
   bucket.  Each member is paired with the bucket's best connected one, and
   after linked members have been grouped, only members of different groups
   are still compared, inside tasks and block by block, so a bucket never
   gives all its pairs.
3. Candidates are compared signature batch by signature batch.  After each
   batch, pairs whose similarity can hardly reach the threshold, given the
   matches so far, are dropped (BayesLSH, Satuluri and Parthasarathy, 2012).
4. The rest are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostar.llm.components import components
from velostar.llm.staging import small_side, staged
from velostar.llm.words import WHITE_SPACE, WordHasher, parts_of, run_hashes, text_bytes

BAND_ROWS = 8
BATCH = 20
# Members of a bucket on each side of one comparison; a fuller bucket is compared block by block.
BLOCK = 256
# Pairs of a block whose bands are compared at once.
PAIRS = 8192


def bands_for(percent: int, miss: float) -> int:
    """So many bands that a pair at the threshold shares none with a chance below ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def least_matches(percent: int, miss: float, length: int) -> list[int]:
    """After 20, 40, ... compared values: the fewest matches with which a pair stays a candidate.

    With a uniform prior, a pair with m matches of n reaches similarity t
    with the chance that a binomial (n + 1, t) is at most m.
    """
    t, out = percent / 100, []
    for n in range(BATCH, length + 1, BATCH):
        total, m = 0.0, -1
        while total < miss:
            m += 1
            total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def _shingle_sets(hasher: WordHasher, texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``words`` words; a shorter text is one run."""
    found = hasher(*text_bytes(texts))
    runs = run_hashes(found.hashes, words)
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
        if b - a >= words:
            yield np.unique(runs[a : b - words + 1])
        else:
            yield run_hashes(found.hashes[a:b], b - a) + np.uint64(b - a) if b > a else runs[:0]


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int, length: int) -> DataFrame:
    """``id, n_shingles, key1, key2, bands, signature``; equal keys mean equal shingle sets.

    A signature keeps one byte of each MinHash value; its bands are hashes of
    eight whole values.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        random = np.random.Generator(np.random.PCG64(8))
        factor = random.integers(0, 2**63, length, np.uint64) * np.uint64(2) + np.uint64(1)
        shift = random.integers(0, 2**63, length, np.uint64)
        for batch in (rows for whole in batches for rows in parts_of(whole, 1)):
            sizes, keys, bands, values = [], [], [], []
            for shingles in _shingle_sets(hasher, batch.column(1), words):
                least = np.full(length, 2**32 - 1, np.uint64)
                for i in range(0, len(shingles), 2048):
                    least = np.minimum(least, ((shingles[i : i + 2048, None] * factor + shift) >> np.uint64(32)).min(axis=0))
                sizes.append(len(shingles))
                keys.append(np.frombuffer(blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64))
                bands.append(run_hashes(least, BAND_ROWS)[: length - BAND_ROWS + 1 : BAND_ROWS].view(np.int64))
                values.append((least & np.uint64(255)).astype(np.uint8).tobytes())
            n = len(sizes)
            if n:
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(bands[0])), pa.array(np.concatenate(bands)))
                key = np.array(keys)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(key[:, 0]), pa.array(key[:, 1]), lists, pa.array(values, pa.binary())],
                    ["id", "n_shingles", "key1", "key2", "bands", "signature"],
                )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(
        sign, "id long, n_shingles long, key1 long, key2 long, bands array<long>, signature binary"
    )


def _matrix(signatures: pa.Array, length: int) -> np.ndarray:
    data, at = text_bytes(signatures)
    return data[at[0] : at[-1]].reshape(-1, length)


def _survivors(x: np.ndarray, y: np.ndarray, i: np.ndarray, j: np.ndarray, least: list[int]) -> np.ndarray:
    """Which pairs of rows ``x[i], y[j]`` stay candidates after all batches of values."""
    alive, matches = np.arange(len(i)), np.zeros(len(i), int)
    for k, m in enumerate(least):
        part = slice(k * BATCH, (k + 1) * BATCH)
        matches = matches + (x[i[alive], part] == y[j[alive], part]).sum(axis=1)
        alive, matches = alive[matches >= m], matches[matches >= m]
    return alive


def _plausible(pairs: DataFrame, signs: DataFrame, least: list[int], length: int) -> DataFrame:
    """The pairs ``a, b`` that the signatures leave possible."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = np.arange(len(batch))
            alive = _survivors(_matrix(batch.column(2), length), _matrix(batch.column(3), length), each, each, least)
            yield batch.select([0, 1]).take(pa.array(alive))

    one, other = (signs.select(F.col("id").alias(k), F.col("signature").alias(f"s{k}")) for k in "ab")
    return pairs.join(one, "a").join(other, "b").select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def _of_one_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted batches cut, and joined, so that each part holds all rows of one value of the first column."""
    held = None
    for batch in batches:
        rows = batch if held is None else pa.concat_batches([held, batch])
        keys = rows.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
        for a, b in zip(edges, edges[1:], strict=False):
            yield rows.slice(a, b - a)
        held = rows.slice(edges[-1])
    if held is not None:
        yield held


def _links_between(pairs: Iterable[tuple[int, int]], groups: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Those of the ``pairs`` that are similar on their full sets, without any that join what is joined already."""
    joined = {g: g for g in groups}

    def find(g: int) -> int:
        while joined[g] != g:
            joined[g] = g = joined[joined[g]]
        return g

    for i, j in pairs:
        one, other = find(groups[i]), find(groups[j])
        if one == other:
            continue
        shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        if shared * 100 >= (len(sets[i]) + len(sets[j]) - shared) * percent:
            joined[one] = other
            yield i, j


def _across(members: DataFrame, signs: DataFrame, groups: DataFrame, texts: DataFrame, percent: int, words: int, least: list[int], length: int) -> DataFrame:
    """Links ``a, b`` between a bucket's members that no link has brought into one group yet.

    Pairs exist only inside tasks.  A first pass over the signatures names
    the members that have a possible partner; a second one gets their full
    sets as well and gives the links that join two groups.
    """

    def possible(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, groups, band, part = (rows.column(k).to_numpy(zero_copy_only=False) for k in (1, 2, 3, 4))
        signs = _matrix(rows.column(5), length)
        bands = rows.column(6).flatten().to_numpy().reshape(len(rows), -1)
        i, j = np.nonzero((groups[:, None] != groups) & (ids[:, None] < ids) & ((part[:, None] != part) | (part.min() == part.max())))
        alive = _survivors(signs, signs, i, j, least)
        i, j = i[alive], j[alive]
        # A pair that shares several bands is looked at in the first of them only.  The bands' own hashes
        # decide, as they do for buckets: a signature's bytes may agree where the whole values differ.
        slices = [slice(k, k + PAIRS) for k in range(0, len(i), PAIRS)]
        first = np.concatenate([np.zeros(0, bool), *((bands[i[k]] == bands[j[k]]).argmax(axis=1) == band[0] for k in slices)])
        return i[first], j[first]

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _of_one_key(batches):
            found = np.unique(np.concatenate(possible(rows)))
            if len(found):
                yield rows.select([0, 1]).take(pa.array(found))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _of_one_key(batches):
            ids, groups = rows.column(1).to_pylist(), rows.column(2).to_pylist()
            sets = [s.values.to_numpy() for s in rows.column(7)]
            pairs = zip(*(x.tolist() for x in possible(rows)), strict=True)
            found = [(ids[i], ids[j]) for i, j in _links_between(pairs, groups, sets, percent)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    grouped = members.join(groups, "id", "left").select("bucket", "band", "id", F.coalesce("component", "id").alias("component"))
    open_buckets = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n"))
    open_buckets = open_buckets.filter("low < high").select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    dealt = grouped.join(open_buckets, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("key")
    blocks = staged(dealt.select(key, "id", "component", "band", "part"), "near-duplicate-blocks")

    def by_block(rows: DataFrame, *more: str) -> DataFrame:
        columns = ["key", "id", "component", "band", "part", "signature", "bands", *more]
        return rows.join(signs, "id").select(*columns).repartition("key").sortWithinPartitions("key")

    found = staged(by_block(blocks).mapInArrow(name, "key long, id long"), "near-duplicate-members")
    sets = _full_sets(found.select("id"), texts, words)
    return by_block(blocks.join(found, ["key", "id"]).join(sets, "id"), "shingles").mapInArrow(link, "a long, b long")


def _full_sets(ids: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """``id, shingles``: the whole shingle sets of the documents in ``ids``, written once."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(WHITE_SPACE)
        for batch in batches:
            for rows in parts_of(batch, 1):
                sets = [s.view(np.int64) for s in _shingle_sets(hasher, rows.column(1), words)]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))], ["id", "shingles"])

    wanted = staged(ids.distinct(), "near-duplicate-ids")
    sets = texts.join(small_side(wanted), "id", "left_semi").mapInArrow(shingle, "id long, shingles array<long>")
    return staged(sets, "near-duplicate-sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, words)
    one, other = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"s{k}")) for k in "ab")
    shared = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(one, "a").join(other, "b").filter(shared * 100 >= (F.size("sa") + F.size("sb") - shared) * percent).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    miss: float = 1e-4,
) -> DataFrame:
    """Groups of documents linked by similar texts.

    Words are runs of characters other than ASCII white space, A-Z taken as
    a-z.  Two documents are linked if their sets of ``words``-word runs have
    a Jaccard similarity of at least ``percent`` / 100; a pair at the
    threshold is missed with a chance of about ``miss``.  Returns for each
    row ``id_col, n_shingles, component_id, kept``: ``component_id`` is the
    smallest id reachable through links, and ``kept`` marks that document.

    A null or blank text has no shingles and is linked with nothing.  Rows
    that repeat an id each keep their own row.  A row with a null id is compared with nothing and kept, with a
    null ``component_id``.  Other columns are ignored.
    """
    bands = bands_for(percent, miss)
    length = math.ceil(bands * BAND_ROWS / BATCH) * BATCH
    rows = staged(signatures(docs, id_col, text_col, words, length), "near-duplicate-signatures")
    usable = rows.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = staged(usable.groupBy("key1", "key2").agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "near-duplicate-classes")
    signs = classes.select("id", "signature", "bands")
    least = least_matches(percent, miss, length)
    entries = classes.select("id", F.posexplode(F.slice("bands", 1, bands)).alias("band", "value")).select("id", "band", F.xxhash64("band", "value").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = staged(entries.join(shared, "bucket"), "near-duplicate-buckets")
    # The original of many edited copies shares more buckets with them than they do with each other.
    company = members.groupBy("id").agg(F.sum("n").alias("company"))
    central = members.join(company, "id").groupBy("bucket").agg(F.max(F.struct("company", -F.col("id"))).alias("c"))
    central = central.select("bucket", (-F.col("c.col2")).alias("centre"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    ends = F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")
    stars = members.join(central, "bucket").filter("id != centre").select(*ends).distinct()
    candidates = staged(_plausible(stars, signs, least, length), "near-duplicate-candidates")
    links = staged(_confirmed(candidates, texts, percent, words), "near-duplicate-links")
    across = staged(_across(members, signs, components(links), texts, percent, words, least, length).distinct(), "near-duplicate-links")
    groups = components(links.unionByName(across))
    ends = classes.join(groups, "id", "left").select("key1", "key2", F.coalesce("component", "id").alias("component"))
    return _labelled(rows, ends, id_col)


def _labelled(rows: DataFrame, classes: DataFrame, id_col: str) -> DataFrame:
    labelled = rows.join(classes, ["key1", "key2"], "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("component")).otherwise(F.col("id"))
    return labelled.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
