"""Ready queries over stored ``documents``, ``embeddings`` and ``pages``.

Each takes ``(spark, folder)`` and returns compact results: counts, spans, ids
and SHA-256 digests of texts, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.bpe_codec import encode_and_decode
from txnflow.llm.fill_in_middle import output_pieces, restored_pieces, with_digest
from txnflow.llm.fuzzy_passages import shared_passages
from txnflow.llm.jaccard_join import near_duplicate_groups
from txnflow.llm.line_dedup import drop_shared_lines
from txnflow.llm.packing import pack_documents
from txnflow.llm.page_text import extract_main_text
from txnflow.llm.personal_data import KINDS, find_personal_data, kind_count, spans_text
from txnflow.llm.phrase_mining import mine_phrases
from txnflow.llm.quality_cascade import quality_report
from txnflow.llm.source_mixing import plan_mix, word_sizes
from txnflow.llm.suffix_dedup import drop_repeated_bytes
from txnflow.llm.vector_search import nearest_neighbours
from txnflow.sources.tables import read_table


def default_model() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[kind_count("base", kind).alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(spans_text("base").cast("binary"), 256).alias("base_sha256"), spans_text("spans").alias("spans"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after lines found in ten or more documents are dropped."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and the verdict on every document."""
    return quality_report(read_table(spark, folder, "documents"))


def fuzzy_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 words or more that documents share with at most a fifth of their words changed."""
    return shared_passages(read_table(spark, folder, "documents"))


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur elsewhere."""
    kept = drop_repeated_bytes(read_table(spark, folder, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources to weights 5, 2 and 1 takes."""
    plan = plan_mix(word_sizes(read_table(spark, folder, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), size=3, percent=90)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), default_model())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text and of the text restored from it."""
    output = with_digest(output_pieces(read_table(spark, folder, "documents")), "output_sha256")
    restored = with_digest(restored_pieces(output), "restored_sha256")
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    # each digest stands on the last piece of its order
    return (restored.where("output_sha256 is not null or restored_sha256 is not null").groupBy("row", *columns)
            .agg(F.max("output_sha256").alias("output_sha256"), F.max("restored_sha256").alias("restored_sha256")).drop("row"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2048 tokens, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         F.col("doc_tokens"), "sequence_id", "offset")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return mine_phrases(read_table(spark, folder, "documents"))
