"""The corpus pipeline: from raw documents to packed training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostar.llm import jobs
from velostar.llm.staging import staged
from velostar.sources.tables import read_table

# Each stage takes (spark, docs, tables_dir); all but the last return documents.
STAGES = [
    ("toxicity", jobs.keep_civil),
    ("line deduplication", jobs.drop_repeated_lines),
    ("near-duplicate removal", jobs.keep_one_of_near_duplicates),
    ("benchmark decontamination", jobs.drop_contaminated),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
