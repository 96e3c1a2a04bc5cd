"""Line deduplication: repeated runs of lines, found by prefix doubling over all texts.

A text is a sequence of line numbers.  In round k, every position whose next
2^k lines also occur elsewhere has the rank of these lines among all others;
positions of one rank form an interval of the suffix array whose common
prefix has at least 2^k lines.  Two ranks, one 2^k lines after the other,
give the order by twice as many lines.  Positions that become unique leave,
so the rounds end with the longest repeated run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostar.llm.staging import staged

PLACE = ["id", "text_key"]
# Chinese and Japanese, then Thai, Lao, Burmese and Khmer, put no spaces between words.  Without
# a dictionary, each stretch of so many characters that goes on counts as one more word.
_UNSPACED = {r"[\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}]": 3, r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]": 6}
_FURTHER_WORD = "|".join(f"{letter}{{{n}}}(?={letter})" for letter, n in _UNSPACED.items())


def _ranked(positions: DataFrame, keys: list[str]) -> DataFrame:
    """Positions whose ``keys`` occur more than once, with the keys' rank in sorted order.

    ``later`` marks all positions of a rank but the first one.
    """
    here = F.struct("id", "text_key", "line")
    groups = positions.groupBy(*keys).agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Numbers given in sorted partitions rise with the keys.
    ranks = groups.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("rank", F.monotonically_increasing_id())
    joined = positions.join(ranks, keys)
    return staged(joined.select(*PLACE, "line", "words", "rank", (here != F.col("first")).alias("later")), "line-ranks")


def repeated_runs(docs: DataFrame, least_words: int) -> DataFrame:
    """``id, text_key, runs`` for rows ``id, text_key, text``: ranges of lines to delete, ends included."""
    lines = docs.select(*PLACE, F.posexplode(F.split("text", "\n")).alias("line", "text"))
    words = F.size(F.filter(F.split("text", r"\s"), lambda w: w != "")) + F.regexp_count("text", F.lit(_FURTHER_WORD))
    positions = lines.select(*PLACE, "line", F.xxhash64("text").alias("hash"), words.alias("words"))
    level = _ranked(positions, ["hash"])
    length, covered = 1, None
    while True:
        later = level.filter("later").select(*PLACE, "line", "words", F.lit(length).alias("length"))
        covered = later if covered is None else covered.unionByName(later)
        ahead = Window.partitionBy(*PLACE).orderBy("line").rangeBetween(length, length)
        pairs = level.drop("later").withColumn("next", F.max("rank").over(ahead)).filter("next is not null")
        level = _ranked(pairs.withColumnRenamed("rank", "prefix"), ["prefix", "next"])
        length *= 2
        if level.isEmpty():
            break
    # Blocks that overlap belong to one maximal run.
    best = covered.groupBy(*PLACE, "line").agg(F.max("length").alias("length"), F.first("words").alias("words"))
    order = Window.partitionBy(*PLACE).orderBy("line")
    reached = F.max(F.col("line") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = best.withColumn("starts", (F.col("line") >= F.coalesce(reached, F.lit(0))).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(order)).groupBy(*PLACE, "run")
    runs = runs.agg(F.min("line").alias("from"), F.max("line").alias("to"), F.sum("words").alias("words")).filter(F.col("words") >= least_words)
    return runs.groupBy(*PLACE).agg(F.collect_list(F.struct("from", "to")).alias("runs"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 2) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text_col``, and ``n_lines_removed``.

    A run counts if it has at least ``least_words`` words in all, so single
    words that recur by chance stay unless their neighbours recur with them.
    In scripts without spaces, words are estimated from the characters.
    The copy in the document of the smallest id, and the first one within it,
    stays.  A text may become empty, not null.

    Null texts stay null, rows with a null id stay as they are and aren't
    compared, and an identical row given twice counts once: both are treated
    alike.  All other columns are kept.
    """
    key = F.xxhash64(text_col)
    texts = docs.select(F.col(id_col).alias("id"), key.alias("text_key"), F.col(text_col).alias("text"))
    runs = repeated_runs(texts.filter("id is not null and text is not null"), least_words)
    runs = runs.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("runs").alias("_runs"))
    joined = docs.withColumn("_text_key", key).join(runs, (F.col(id_col) == F.col("_id")) & (F.col("_text_key") == F.col("_key")), "left")
    lines = F.split(text_col, "\n")
    rest = F.filter(lines, lambda _, i: ~F.exists("_runs", lambda r: i.between(r["from"], r["to"])))
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["to"] - r["from"] + 1)
    changed = F.col("_runs").isNotNull()
    kept = [c for c in docs.columns if c != "n_lines_removed"]
    return joined.select(
        *[F.when(changed, F.array_join(rest, "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in kept],
        F.when(changed, removed).otherwise(0).alias("n_lines_removed"),
    )
