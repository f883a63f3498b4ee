"""A training corpus from raw documents, in stages that each read what the last one kept.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame with the
columns of ``documents``; the last one returns token ids instead.  ``run``
writes each stage's result as Parquet to the shared work folder and reads it
back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.bpe_codec import encode_and_decode
from txnflow.llm.jaccard_join import near_duplicate_groups
from txnflow.llm.line_dedup import drop_shared_lines
from txnflow.llm.quality_cascade import keep_good_documents
from txnflow.llm.queries import default_model
from txnflow.llm.source_mixing import mix_sources
from txnflow.llm.stored import stored
from txnflow.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive, symbol-heavy and shouting documents."""
    return keep_good_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents hold; ``n_chars`` follows the new text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares four fifths of its five-word sequences."""
    first = near_duplicate_groups(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of each source to its target share, some of them several times."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text again."""
    coded = encode_and_decode(docs.select("doc_id", "source", "text"), default_model())
    return coded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [("quality", quality), ("shared_lines", shared_lines), ("near_duplicates", near_duplicates), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
