"""Packing of token ids into sequences of equal length that mix all sources.

Every document becomes its token ids and an end id.  The documents of a source form
a queue, in an order that follows from a seeded hash.  Deficit round-robin serves the
queues: in each round, one per sequence, a source gains its share of ``length`` tokens
and sends the slices of documents that its balance covers.  What is left over is
carried to the next round.  As all queues end together, the round of a slice follows
from where it ends in its queue, so running totals give every slice its place and no
task has to play the rounds in order: balances carry across partitions too.

The slices stand one after another in sequences of ``length`` ids; only the last one
is padded.  Each sequence holds the sources in their shares, up to a slice of each.

A null text gives the end id alone.  Rows that repeat a ``doc_id`` are packed each on
their own; a null source is a source like any other.  Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnflow.llm.stored import stored
from txnflow.llm.text_arrays import TextBatch, slices
from txnflow.session import ship_package

# Ids that a source sends at once at most; smaller slices mix better and cut documents more often.
SLICE = 256
# Parts of each source's queue, and rounds in a block, for which running totals are kept.
QUEUE_PARTS = 1024
BLOCK_ROUNDS = 1024
# Different words whose ids a worker keeps.
REMEMBERED_WORDS = 500_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"]] = True  # all but ' and |, which begin contractions or stand in special tokens
_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordTokens:
    """Token ids of whole texts from the ids of their words.

    The vocabulary's tokens end at white space, and where punctuation follows a
    letter, so a word has the same ids wherever it stands.  Each different word is
    given to the tokenizer once.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, int] = {}
        self.forget()
        self.end_id = end_id
        vocabulary, suffix = self.tokenizer.get_vocab(), self.tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        whole, parts = ([i for x in texts for i in self.tokenizer.encode(x, add_special_tokens=False).ids] for texts in (["Ab,\n 1é."], ["Ab", ",\n", " 1é."]))
        if whole != parts or not suffix:
            raise ValueError("the tokenizer must mark ends of words, drop white space and keep punctuation apart, so that words can be encoded on their own")

    def forget(self) -> None:
        """Begin with no known words."""
        self.known.clear()
        self.ids, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int32)

    def _remember(self, words: list[bytes], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(sizes)), strict=True))
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes.astype(np.int32)])

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Where each word stands among the known ones; new ones are encoded."""
        new = [word for word in words if word not in self.known]
        texts = [word.decode() for word in new]
        plain = [_LETTERS.fullmatch(text) is not None for text in texts]
        letters, others = list(compress(new, plain)), [word for word, is_plain in zip(new, plain, strict=True) if not is_plain]
        if letters:  # in one text; each ends with the only id that marks an end
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(compress(texts, plain))], add_special_tokens=False)[0].ids, dtype="<u4")
            self._remember(letters, ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1))
        if others:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)]
            self._remember(others, np.fromiter(chain.from_iterable(found), "<u4"), np.fromiter(map(len, found), np.int32, len(found)))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Each text's ids as unsigned 32-bit little-endian numbers, with the end id, and how many they are."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        batch = TextBatch(texts)
        data, white = batch.data, batch.white
        begins = np.zeros(len(data), dtype=bool)
        begins[1:] = _LETTER[data[:-1]] & _PUNCTUATION[data[1:]]
        begins[batch.words[0]] = True
        text_of = np.searchsorted(batch.offsets, np.flatnonzero(begins), side="right") - 1
        dense = data[~white]
        bounds = np.append(np.flatnonzero(begins[~white]), len(dense)).astype(np.int64)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(text_of), [None, pa.py_buffer(bounds), pa.py_buffer(dense)]).dictionary_encode()
        numbers = self.numbers(words.dictionary.to_pylist())[words.indices.to_numpy(zero_copy_only=False)]
        # the end id is one more word behind each text
        ids, sizes = np.append(self.ids, np.uint32(self.end_id)), np.append(self.sizes, np.int32(1))
        numbers = np.insert(numbers, np.searchsorted(text_of, np.arange(batch.rows), side="right"), len(sizes) - 1)
        places, lengths = np.cumsum(sizes, dtype=np.int64) - sizes, sizes[numbers]
        ends = np.cumsum(lengths, dtype=np.int64)
        step = np.ones(int(ends[-1]) if len(ends) else 0, dtype=np.int64)  # from one id's place to the next one's
        filled = np.flatnonzero(lengths)
        first, at = places[numbers[filled]], (ends - lengths)[filled]
        step[at] = first - np.concatenate([[0], first[:-1] + lengths[filled][:-1] - 1])
        chosen = ids[np.cumsum(step)]
        until = np.concatenate([[0], ends[numbers == len(sizes) - 1]])
        whole = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.rows, [None, pa.py_buffer(until * 4), pa.py_buffer(chosen)])
        return whole.cast(pa.binary()), np.diff(until)


_loaded: dict[tuple[str, int], WordTokens] = {}


def word_tokens(tokenizer_file: str, end_id: int) -> WordTokens:
    """The worker's tokens of a vocabulary, kept for all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task one core
    if (tokenizer_file, end_id) not in _loaded:
        _loaded[tokenizer_file, end_id] = WordTokens(tokenizer_file, end_id)
    return _loaded[tokenizer_file, end_id]


def document_tokens(docs: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` (unsigned 32-bit little-endian) and their number ``n``.

    ``tokenizer_file`` is a path that every executor can open.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_file, end_id)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, n = tokens.encode(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("source"), ids, pa.array(n)], names=["doc_id", "source", "ids", "n"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, ids binary, n long")


def plan_rounds(lengths: DataFrame, length: int, seed: int) -> DataFrame:
    """The pieces of every row and where they stand in the stream of all ids.

    ``lengths`` has ``row``, ``doc_id``, ``source`` and ``n``.  The result has ``row``, ``start``,
    ``end`` and ``place``: ids ``start`` to ``end`` of the row begin at ``place``.
    """
    total = lengths.agg(F.sum("n")).first()[0] or 0
    queued = lengths.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")).withColumn("part", F.pmod("order", F.lit(QUEUE_PARTS)))
    by_part = queued.groupBy("source", "part").agg(F.sum("n").alias("part_n"))
    queue = Window.partitionBy("source").orderBy("part")
    parts = by_part.select(F.col("source").alias("s"), F.col("part").alias("p"), (F.sum("part_n").over(queue) - F.col("part_n")).alias("part_from"),
                           F.sum("part_n").over(Window.partitionBy("source")).alias("source_n"))
    within = F.sum("n").over(Window.partitionBy("source", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0))
    placed = (queued.withColumn("until", within)
              .join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .select("row", "source", "n", (F.col("part_from") + F.col("until") - F.col("n")).alias("since"),
                      (F.col("source_n") / F.lit(max(total, 1)) * length).alias("share")))
    # the slice that ends at e is sent in the first round by which its source has gained e ids
    last = F.ceil(F.col("n") / SLICE) - 1
    rounds = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: F.ceil((F.col("since") + F.least((i + 1) * SLICE, "n")) / F.col("share")) - 1)
    begins = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda i: (i == 0) | (F.get("rounds", i.cast("int")) != F.get("rounds", (i - 1).cast("int"))))
    pieces = placed.withColumn("rounds", rounds).withColumn("begins", begins).select("row", "source", "since", "n", F.inline(F.transform("begins", lambda b, k: F.struct(
        (b * SLICE).alias("start"), F.coalesce(F.get("begins", k + 1) * SLICE, "n").alias("end"), F.get("rounds", b.cast("int")).alias("round")))))
    pieces = stored(pieces.withColumn("block", F.floor(F.col("round") / BLOCK_ROUNDS)), "packing-rounds")
    size = F.col("end") - F.col("start")
    blocks = pieces.groupBy("block").agg(F.sum(size).alias("block_n"))
    starts = blocks.select(F.col("block").alias("b"), (F.sum("block_n").over(Window.orderBy("block")) - F.col("block_n")).alias("block_from"))
    sent = Window.partitionBy("block").orderBy("round", "source", "since", "start", "row").rowsBetween(Window.unboundedPreceding, 0)
    return (pieces.withColumn("until", F.sum(size).over(sent)).join(starts, F.col("block") == F.col("b"))
            .select("row", "start", "end", (F.col("block_from") + F.col("until") - size).alias("place")))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, seed: int = 1) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    ``doc_id``, ``start`` (ids of the document before the piece), ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids``, unsigned 32-bit little-endian numbers.  The ids of a sequence are those
    of its pieces by ``offset``.
    """
    tokens = stored(document_tokens(docs, tokenizer_file, end_id).withColumn("row", F.monotonically_increasing_id()), "document-tokens")
    plan = plan_rounds(tokens.select("row", "doc_id", "source", "n"), length, seed)
    # cut at the ends of sequences
    number = F.explode(F.sequence(F.floor(F.col("place") / length), F.floor((F.col("place") + F.col("end") - F.col("start") - 1) / length)))
    cut = plan.withColumn("sequence_id", number)
    begin, end = F.greatest("place", F.col("sequence_id") * length), F.least(F.col("place") + F.col("end") - F.col("start"), (F.col("sequence_id") + 1) * length)
    cut = cut.select("row", (F.col("start") + begin - F.col("place")).alias("start"), (end - begin).alias("length"), "sequence_id", (begin % length).alias("offset"))
    by_row = cut.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    # the pieces are cut out of the ids within one row, so that long documents are not copied once for each piece
    pieces = F.transform("pieces", lambda p: F.struct(
        p["start"].alias("start"), p["sequence_id"].alias("sequence_id"), p["offset"].alias("offset"),
        F.substring("ids", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids")))
    return (tokens.join(by_row, "row").select("doc_id", F.col("n").alias("doc_tokens"), pieces.alias("pieces"))
            .select("doc_id", "doc_tokens", F.inline("pieces")))
