"""Named queries over the text and vector tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import (
    decontamination, language, line_runs, near_duplicates, packing, personal_data, quality, repeated_spans, token_counts, toxicity, vector_duplicates,
)
from velostar.llm.staging import small_side, staged
from velostar.sources.tables import read_table


def _held_out(id_col: str = "doc_id", parts: int = 3, part: int = 1) -> Column:
    """One of ``parts`` parts of the documents, chosen by their id, from which no label is learned."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def _vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document under the vocabulary ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    return token_counts.token_counts(read_table(spark, tables_dir, "documents"), _vocabulary())


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in each document."""
    return personal_data.personal_data(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, predicted from its text alone."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out().alias("held_out"))
    profiles = language.learn_profiles(docs.filter("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), profiles, F.col("text")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, measured in tokens of the same vocabulary as their counts."""
    return pack(spark, read_table(spark, tables_dir, "documents"), tables_dir)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with later copies of repeated line runs deleted."""
    return line_runs.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.98."""
    return vector_duplicates.vector_duplicates(read_table(spark, tables_dir, "embeddings"))


def _toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.Model:
    labels = read_table(spark, tables_dir, "labels").filter(~_held_out())
    return toxicity.fit(toxicity.labelled_sample(docs, labels), F.col("toxic"), F.xxhash64("doc_id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; 0.7 and more is predicted toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, _toxicity_model(spark, docs, tables_dir))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score; 0.3 and more is predicted good."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), _held_out(parts=5, part=0)
    labels = read_table(spark, tables_dir, "labels").filter(~held_out)
    model = quality.fit(toxicity.labelled_sample(docs, labels, label_col="quality"), F.col("quality"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs have a similarity of at least 0.85."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def documents_without_repeated_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has already."""
    return repeated_spans.without_repeated_spans(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage and where its parts lie."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


# Stages of the corpus pipeline: (spark, docs, tables_dir) -> documents.


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    scored = toxicity.score(docs, _toxicity_model(spark, docs, tables_dir), score_col="_toxicity")
    return scored.filter("_toxicity < 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; one that held nothing else goes.

    ``n_chars``, if there, follows the new text.
    """
    left = line_runs.without_repeated_lines(docs).filter("n_lines_removed = 0 or trim(text) != ''")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(small_side(staged(ids.select("doc_id").distinct(), "dropped-documents")), "doc_id", "left_anti")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    return _without(docs, near_duplicates.near_duplicates(docs).filter("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; those without an id can't be named and stay."""
    return _without(docs, decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences that hold all the documents' tokens."""
    return packing.pack_documents(docs, F.col("text"), measure=partial(token_counts.text_tokens, _vocabulary()))
