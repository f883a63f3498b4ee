"""Phrases whose words stand together far more often than chance: collocations.

Texts are lower-cased (A-Z), split at punctuation and line breaks into pieces and
those into words.  Every word opens a window of up to ``LONGEST`` words, padded with
nulls where its piece ends.  Only these longest windows are counted; a ROLLUP over
their word columns then sums the counts of ever shorter prefixes, which are the
counts of all phrases, without a separate pass for each phrase length.

A phrase can only be frequent when all shorter ones in it are.  So words and pairs
are counted first, as hashes, then triples of frequent pairs, and the frequent ones set
bits of a filter of fixed size.  A window ends early where its next pair or triple is
not in the filter.  One that gets in by chance only leaves a window longer, so the
filter changes the amount of work and no count.

Texts and languages may be null: a null text has no words, a null language counts as
``und``.  Repeated rows count each time.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.stored import stored
from txnflow.llm.text_arrays import WHITE, TextBatch, mix, slices, windows
from txnflow.session import ship_package

LONGEST = 5
WORDS = [f"w{i + 1}" for i in range(LONGEST)]
# The filter of frequent words and pairs has 2 ** FILTER_BITS bits (8 MB).
FILTER_BITS = 26
# Distinct hashes or windows that a task collects before it hands their counts on.
HELD_COUNTS = 500_000
# Text bytes whose words a task holds at once.
HELD_BYTES = 1 << 19
# Parts in which each language's candidates are ranked before the final ranking.
RANK_PARTS = 64

_PIECE_END = np.zeros(256, dtype=bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS = _PIECE_END.copy()
_BETWEEN_WORDS[[0x20, 0x09]] = True


class PhraseBatch(TextBatch):
    """Texts whose words also end at punctuation."""

    @property
    def white(self) -> np.ndarray:
        return _BETWEEN_WORDS[self.data]

    def pieces(self) -> np.ndarray:
        """The number of the piece that each word stands in; it rises along the batch."""
        starts, _, texts = self.words
        return np.cumsum(_PIECE_END[self.data], dtype=np.int64)[starts] + texts if len(starts) else texts


def _language_codes(langs: list[str]) -> np.ndarray:
    """A hash of each language, the same in every task."""
    batch = TextBatch(pa.array(langs, pa.string()))
    return batch.hashes(batch.offsets[:-1], batch.offsets[1:])


class HashedWords:
    """The words of a batch with 64-bit hashes of all runs of words, each within its language."""

    def __init__(self, texts: pa.Array, langs: list[str]):
        self.batch = PhraseBatch(texts)
        self.languages = _language_codes(langs)[self.batch.words[2]]
        self.words = mix(self.batch.word_hashes(lower=True) + mix(self.languages))
        self.pieces = self.batch.pieces()

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words within a piece."""
        return windows(self.words, self.pieces, size)

    def known_runs(self, size: int, bits: np.ndarray) -> np.ndarray:
        """For every word, and ``LONGEST`` places beyond the last, whether the run that begins there is in the filter."""
        hashes, first = self.runs(size)
        out = np.zeros(len(self.words) + LONGEST, dtype=bool)
        out[first[_in_filter(hashes, bits)]] = True
        return out


def _in_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _counted(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the sums of their counts."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(values) else np.zeros(0, np.int64)
    if counts is None:
        return ordered[first], np.diff(np.append(first, len(values)))
    return ordered[first], np.add.reduceat(counts[order], first) if len(values) else counts


def _count_hashes(batches: Iterator[pa.RecordBatch], hashes_of: Callable[[HashedWords], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of the hashes that ``hashes_of`` takes from each batch, added up within the task as far as they fit."""
    held, counts, waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _counted(np.concatenate([held, *[h for h, _ in waiting]]), np.concatenate([counts, *[n for _, n in waiting]]))

    for batch in batches:
        for part in slices(batch, "text", HELD_BYTES):
            waiting.append(_counted(hashes_of(HashedWords(part.column("text"), part.column("lang").to_pylist()))))
            if sum(len(h) for h, _ in waiting) > HELD_COUNTS:
                (held, counts), waiting = merged(), []
                if len(held) > HELD_COUNTS:
                    yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], names=["hash", "n"])
                    held, counts = held[:0], counts[:0]
    held, counts = merged()
    yield pa.RecordBatch.from_arrays([pa.array(held.view(np.int64)), pa.array(counts)], names=["hash", "n"])


def _frequent_bits(texts: DataFrame, hashes_of: Callable[[HashedWords], np.ndarray], min_count: int) -> np.ndarray:
    """Bits of all hashes that occur ``min_count`` times or more; their size is fixed."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1  # Spark's bitmaps number their bits from 1
    rows = (texts.mapInArrow(lambda batches: _count_hashes(batches, hashes_of), "hash long, n long")
            .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())  # at most 2 ** FILTER_BITS bits in all
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in rows:
        part = np.frombuffer(row.bits, dtype=np.uint8)
        bits[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return bits


def frequent_filter(texts: DataFrame, min_count: int) -> Broadcast:
    """A filter that holds all words, pairs and triples that occur ``min_count`` times or more."""
    context = texts.sparkSession.sparkContext
    pairs = context.broadcast(_frequent_bits(texts, lambda found: np.concatenate([found.words, found.runs(2)[0]]), min_count))

    def triples(found: HashedWords) -> np.ndarray:
        hashes, first = found.runs(3)
        known = found.known_runs(2, pairs.value)
        return hashes[known[first] & known[first + 1]]

    return context.broadcast(pairs.value | _frequent_bits(texts, triples, min_count))


def padded_windows(texts: DataFrame, min_count: int) -> DataFrame:
    """Counts of the longest windows: ``lang``, the word columns and ``n``; words outside the filter are null."""
    bits = frequent_filter(texts, min_count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", HELD_BYTES):
                langs = part.column("lang").to_pylist()
                yield _windows_of(HashedWords(part.column("text"), langs), langs, bits.value)

    schema = ", ".join(["lang string", *[f"{w} string" for w in WORDS], "n long"])
    return texts.mapInArrow(run, schema)


def _windows_of(found: HashedWords, langs: list[str], bits: np.ndarray) -> pa.RecordBatch:
    """The distinct windows of a batch with their counts."""
    (starts, ends, texts), words, n = found.batch.words, found.words, len(found.words)
    going = _in_filter(words, bits)
    pairs, triples = found.known_runs(2, bits), found.known_runs(3, bits)
    # all words that aren't frequent share one empty window in their language
    key, length = np.where(going, words, found.languages), going.astype(np.int64)
    following = np.append(words, np.zeros(LONGEST, np.uint64))
    for i in range(1, LONGEST):
        going = going & (pairs[:n] if i == 1 else triples[i - 2:n + i - 2])
        length += going
        key = np.where(going, mix(key) + following[i:n + i], key)  # differs with the order of the words
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if n else np.zeros(0, np.int64)
    counts, first = np.diff(np.append(first, n)), order[first]
    lowered = found.batch.data.tobytes().lower()  # ASCII letters only
    columns, text_of = [], {}
    for i in range(LONGEST):
        column = []
        for word, code, inside in zip((first + i).tolist(), following[first + i].tolist(), (length[first] > i).tolist(), strict=True):
            if inside and code not in text_of:
                text_of[code] = lowered[starts[word]:ends[word]].decode()
            column.append(text_of[code] if inside else None)
        columns.append(pa.array(column, pa.string()))
    languages = pa.array([langs[t] for t in texts[first].tolist()], pa.string())
    return pa.RecordBatch.from_arrays([languages, *columns, pa.array(counts)], names=["lang", *WORDS, "n"])


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """All words and phrases that occur ``min_count`` times or more: ``lang``, ``words``, ``f``; the empty phrase counts all words."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = padded_windows(texts, min_count).groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
    prefixes = (counted.rollup("lang", *WORDS)
                .agg(F.sum("n").alias("f"), F.grouping_id().alias("left_out")).where("lang is not null"))
    # A prefix of k words leaves the last LONGEST - k columns out; its own words are all filled
    size = LONGEST - F.bit_count("left_out")
    words = F.array_compact(F.array(*WORDS))
    return (prefixes.where((F.size(words) == size) & ((F.col("f") >= min_count) | (size == 0)))
            .select("lang", words.alias("words"), "f"))


def mine_phrases(docs: DataFrame, min_count: int = 100, per_language: int = 2000, absorb_percent: int = 100) -> DataFrame:
    """Each language's best phrases of 2 to ``LONGEST`` words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's count, ``n`` that of all words.  Where a phrase is cut in two
    parts with counts ``l`` and ``r``, it scores floor(1000 * a * n / (l * r)), exactly; its
    worst cut counts, the earliest on ties.  A phrase goes when a longer frequent phrase
    around it has at least ``absorb_percent`` of its count.  Equal scores are ordered by
    ``a``, then by the phrase's bytes.
    """
    counts = stored(phrase_counts(docs, min_count), "phrase-counts")
    totals = counts.where("size(words) = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size(words) > 1")
    # A longer phrase holds one that is a single word longer and at least as frequent
    longer = (phrases.where("size(words) > 2")
              .select("lang", "f", F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"))
              .groupBy("lang", "words").agg(F.max("f").alias("longer")))
    own = (phrases.join(longer, ["lang", "words"], "left")
           .where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("f") * absorb_percent)))
    cuts = own.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    parts = (cuts.withColumn("left", F.expr("slice(words, 1, k)")).withColumn("right", F.expr("slice(words, k + 1, size(words) - k)"))
             .join(counts.select("lang", F.col("words").alias("left"), F.col("f").alias("l")), ["lang", "left"])
             .join(counts.select("lang", F.col("words").alias("right"), F.col("f").alias("r")), ["lang", "right"])
             .join(totals, "lang"))
    score = F.expr("cast(cast(1000 * cast(a as decimal(16, 0)) as decimal(20, 0)) * cast(n as decimal(17, 0)) "
                   "div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0))) as bigint)")
    worst = (parts.withColumn("score", score).groupBy("lang", "words", "a", "n")
             .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
             .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    short = (worst.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
             .where(F.col("rank") <= per_language).drop("part"))
    ranked = short.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
