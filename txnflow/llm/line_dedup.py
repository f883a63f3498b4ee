"""Removal of lines that many documents share, such as menus and licence notes.

A text is split at ``\\n``; a null or empty text is one empty line.  Lines are
compared by their key: the line without outer ASCII white space, A-Z in lower
case.  A key that occurs in at least ``min_documents`` documents loses all its
lines in every document; the other lines stay unchanged and in order.

Only 128-bit hashes of keys are exchanged to count documents, each document
sending a key once.  Rows without a ``doc_id`` keep their text but take part in
no count, repeated ``doc_id`` values count as one document, and extra columns
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.stored import stored

KEY_TRIM = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(text: Column) -> Column:
    """The keys of a text's lines, in order."""
    return F.transform(_lines(text), lambda line: F.translate(F.trim(line, F.lit(KEY_TRIM)), _UPPER, _UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_line_positions(docs: DataFrame, min_documents: int, min_chars: int) -> DataFrame:
    """Per document, the sorted positions of lines whose key ``min_documents`` documents or more hold."""
    lines = stored(docs.where(F.col("doc_id").isNotNull())
                   .select("doc_id", F.posexplode(line_keys(F.col("text"))).alias("position", "key"))
                   .where(F.char_length("key") >= min_chars)
                   .select("doc_id", "position", F.xxhash64("key").alias("hash"), F.xxhash64(F.lit(7), "key").alias("check")),
                   "line-keys")
    common = (lines.select("doc_id", "hash", "check").distinct()
              .groupBy("hash", "check").count().where(F.col("count") >= min_documents).select("hash", "check"))
    return (lines.join(common, ["hash", "check"]).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("position")).alias("__dropped")))


def drop_shared_lines(docs: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``; adds ``n_lines`` and ``n_dropped``."""
    dropped = shared_line_positions(docs.select("doc_id", "text"), min_documents, min_chars)
    # the lines between two dropped positions stay, so the text is put together from whole slices
    bounds = F.concat(F.array(F.lit(-1)), F.col("__dropped"), F.array(F.size("__lines")))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("__dropped") + 1),
        lambda i: F.slice("__lines", F.get("__bounds", i - 1) + 2, F.get("__bounds", i) - F.get("__bounds", i - 1) - 1)))
    return (docs.join(dropped, "doc_id", "left")
            .withColumn("__lines", _lines(F.col("text")))
            .withColumn("__bounds", bounds)
            .withColumn("n_lines", F.size("__lines").cast("long"))
            .withColumn("n_dropped", F.when(F.col("__dropped").isNull(), F.lit(0)).otherwise(F.size("__dropped")).cast("long"))
            .withColumn("text", F.when(F.col("__dropped").isNull(), F.coalesce("text", F.lit("")))
                        .otherwise(F.array_join(kept, "\n")))
            .drop("__lines", "__bounds", "__dropped"))
