"""CSV records from the lines of files, where quoted fields may hold line breaks.

A line break inside quotes belongs to its field, so whether a line begins a record
depends on all lines before it.  Each line is therefore reduced to two facts: whether
a quote is open after it if none was before, and if one was.  They are combined line
by line within a block of a file, then block by block, which tells every block how it
begins.  So a large file is read and cut by many tasks.  Files without such fields,
the usual case, need no ordering at all: each of their lines is a record.

``lines`` has the columns ``file_name``, ``block`` (a stretch of the file, in order), ``at`` (the
order within the block), ``line_no`` and ``line``, without the ``\\n`` that ended it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnflow.session import kept_table

# The inside of a quoted field.  Spark writes a quote as \" and a backslash as \; other
# writers double the quote.  In files of the second kind a backslash is ordinary text.
BACKSLASH = r'[^"\\]*+(?:(?:\\.|"")[^"\\]*+)*+'
DOUBLED = r'[^"]*+(?:""[^"]*+)*+'

# Lines of a stored line table that form one block.
BLOCK_LINES = 100_000


def _field(inside: str) -> str:
    return rf'(?:"{inside}"[^,]*+|[^",][^,]*+|)'


def _leaves_open(text: Column, inside: str) -> Column:
    """Whether a quote is open at the end of ``text``, which begins at a field."""
    cut_escape = r"\\?" if inside == BACKSLASH else ""
    return text.contains('"') & text.rlike(rf'(?s)^(?:{_field(inside)},)*+"{inside}{cut_escape}$')


def _with_effect(lines: DataFrame, inside: str) -> DataFrame:
    """Adds ``opens`` and ``stays``: is a quote open after the line, if none was before it, and if one was."""
    line = F.col("line")
    rest = F.regexp_replace(line, rf'(?s)^{inside}"[^,]*+', "")
    closes = line.contains('"') & line.rlike(rf'(?s)^{inside}"')
    return lines.withColumn("opens", _leaves_open(line, inside)).withColumn(
        "stays", ~closes | ((rest != "") & _leaves_open(F.substring(rest, 2, 2**31 - 1), inside)))


def _combined(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Turns ``opens`` and ``stays`` of single rows into those of all rows up to each, within ``keys``."""
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = df.withColumn("_turns", F.count_if(F.col("opens") & ~F.col("stays")).over(so_far) % 2 == 1)
    # after a row that ends the same way whatever came before, only later turns matter
    settled = F.last(F.when(F.col("opens") == F.col("stays"), F.col("opens") != F.col("_turns")), ignorenulls=True).over(so_far)
    return (turns.withColumn("_settled", settled)
            .withColumn("opens", F.coalesce("_settled", F.lit(False)) != F.col("_turns"))
            .withColumn("stays", F.coalesce("_settled", F.lit(True)) != F.col("_turns")).drop("_turns", "_settled"))


def _block_starts(effects: DataFrame) -> DataFrame:
    """For every block, whether a quote is open where it begins (``inside``)."""
    changes = _combined(effects.where("opens or not stays").select("file_name", "block", "at", "opens", "stays"), ["file_name", "block"], "at")
    ends = changes.groupBy("file_name", "block").agg(F.max_by(F.struct("opens", "stays"), "at").alias("_end"))
    blocks = effects.select("file_name", "block").distinct().join(ends, ["file_name", "block"], "left")
    whole = _combined(blocks.select("file_name", "block", F.coalesce("_end.opens", F.lit(False)).alias("opens"),
                                    F.coalesce("_end.stays", F.lit(True)).alias("stays")), ["file_name"], "block")
    return whole.select("file_name", "block", F.lag("opens", 1, False).over(Window.partitionBy("file_name").orderBy("block")).alias("inside"))


def _long_records(effects: DataFrame) -> DataFrame:
    """Records of files that have fields with line breaks."""
    in_block = Window.partitionBy("file_name", "block").orderBy("at")
    starts = _block_starts(effects)
    after = _combined(effects, ["file_name", "block"], "at").join(starts, ["file_name", "block"])
    after = after.withColumn("_open", F.when(F.col("inside"), F.col("stays")).otherwise(F.col("opens")))
    begins = ~F.coalesce(F.lag("_open").over(in_block), F.col("inside"))
    lines = (after.withColumn("_begins", begins)
             .withColumn("_record", F.last(F.when(F.col("_begins"), F.struct("block", "at")), ignorenulls=True).over(in_block)))
    # lines before a block's first record belong to the last record of the blocks before
    earlier = (lines.groupBy("file_name", "block").agg(F.max("_record").alias("_last"), F.max_by("_open", "at").alias("_block_open"))
               .withColumn("_before", F.max("_last").over(Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))))
    # a quote that is never closed would turn the rest of its file into one record, which is cut off anyway
    file_end = earlier.groupBy("file_name").agg(F.max("_last").alias("_final"), F.max_by("_block_open", "block").alias("_cut_off"))
    lines = (lines.join(earlier.select("file_name", "block", "_before"), ["file_name", "block"]).join(file_end, "file_name")
             .withColumn("_record", F.coalesce("_record", "_before"))
             .where(~F.col("_cut_off") | (F.col("_record") != F.col("_final"))))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    return (lines.groupBy("file_name", "_record").agg(F.min_by("line_no", F.struct("block", "at")).alias("line_no"), parts.alias("_lines"))
            .select("file_name", "line_no", F.array_join(F.transform("_lines", lambda x: x["line"]), "\n").alias("record")))


def records(lines: DataFrame, inside: str = BACKSLASH) -> DataFrame:
    """``file_name``, ``line_no`` of the first line, and ``record``, the text of every record.

    A carriage return that ends a record is taken off; those inside fields stay.  A last
    record whose quote is never closed is left out.
    """
    effects = _with_effect(lines.select("file_name", "block", "at", "line_no", "line"), inside)
    # in most files every line begins and ends outside quotes; only the others are put in order
    broken = kept_table(effects.where("opens").select("file_name").distinct(), "files-with-long-records")
    found = lines.join(broken, "file_name", "left_anti").select("file_name", "line_no", F.col("line").alias("record"))
    if not broken.isEmpty():
        found = found.unionByName(_long_records(kept_table(effects.join(broken, "file_name", "left_semi"), "long-records")))
    return found.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def fields(record: Column, inside: str = BACKSLASH) -> Column:
    """The fields of a record as text: an empty field is null, ``""`` is empty text, and nothing is trimmed."""
    found = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"(?s)({_field(inside)}),"), F.lit(1))
    escaped = r'\\(["\\])|"(")' if inside == BACKSLASH else r'"(")()'

    def value(text: Column) -> Column:
        quoted = F.regexp_extract(text, rf'(?s)^"({inside})"', 1)
        behind = F.regexp_replace(text, rf'(?s)^"{inside}"', "")
        unquoted = F.when(quoted.rlike(r'["\\]'), F.regexp_replace(quoted, escaped, "$1$2")).otherwise(quoted)
        return F.when(text.startswith('"'), F.concat(unquoted, behind)).otherwise(F.nullif(text, F.lit("")))

    return F.transform(found, value)


def in_blocks(lines: DataFrame) -> DataFrame:
    """A line table with ``file_name``, ``line_no`` and ``line`` in the form that ``records`` takes."""
    return lines.select("file_name", F.floor(F.col("line_no") / BLOCK_LINES).alias("block"), F.col("line_no").cast("long").alias("at"), "line_no", "line")
