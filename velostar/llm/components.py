"""Connected components of a table of links, without a step per hop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velostar.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``: the smallest id it reaches.

    Alternating star steps (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014).  Each round relinks an id's larger
    neighbours, then the id and its smaller ones, to the smallest of them.
    The links keep all components connected and settle in one star each,
    after a few rounds in practice.  Each round is one written table; its
    sum of hashes, taken while writing, shows when nothing changes any more.
    """
    a, b = F.col("a"), F.col("b")

    def written(df: DataFrame) -> tuple[DataFrame, tuple]:
        seen = Observation()
        sums = (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("hash"))
        table = staged(df.observe(seen, *sums), "components")
        return table, (seen.get["n"], seen.get["hash"])

    links, state = written(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    before = None
    while state != before:
        before = state
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        low = both.groupBy("a").agg(F.least(a, F.min(b)).alias("m"))
        large = both.filter(b > a).join(low, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        below = large.groupBy("a").agg(F.min(b).alias("m"))
        small = large.join(below, "a").select(b.alias("a"), F.col("m").alias("b")).filter(a != b)
        links, state = written(small.unionByName(below.select("a", F.col("m").alias("b"))).distinct())
    return links.select(a.alias("id"), b.alias("component")).unionByName(links.select(b.alias("id"), b.alias("component")).distinct())
