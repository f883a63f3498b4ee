"""Removal of byte strings that occur more than once anywhere in the corpus.

Every byte covered by a ``length``-byte string that also starts elsewhere, in the
same document or another, is removed; overlapping occurrences count and the
input decides, not what is left.  Texts are UTF-8 bytes, so what is kept is
binary.  Strings never cross documents.  A null text is empty, and rows that
share a ``doc_id`` should hold the same text.

1. Each string is assigned to an anchor, the piece inside it with the smallest
   hash.  Equal strings have equal anchors, so consecutive strings with one
   anchor form a segment and only segments with equal anchors can hold equal
   strings.  Segments that are equal as a whole are settled by their hashes.
2. The remaining segments, found where repeated passages begin and end, go to
   shards by anchor.  A shard sorts all its suffixes: the order by the first
   ``2h`` bytes follows from the order by the first ``h``, and suffixes that
   share a rank have a common prefix of that length.  The tuples of two ranks
   go through a queue of sorted runs on disk, so a shard can be much larger than
   memory.  A suffix with a rank of its own is settled and leaves the sort; those
   that still share a rank at ``length`` bytes are repeated.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.stored import stored
from txnflow.llm.text_arrays import TextBatch, mix, slices
from txnflow.session import ship_package

ANCHOR_BYTES = 48
# Tuples that a shard sorts in memory; more go to disk in runs of this size.
RUN_TUPLES = 1 << 22
# Size of the tables that tell strings which occur once from others before the sort.
HASH_BITS = 25
HASH_BLOCK = 1 << 17
_TUPLE = np.dtype([("first", "<u8"), ("second", "<u8"), ("at", "<i8")])

# Bits of a place in a batch of texts, beside those of its hash; a text can't be longer than 2 GB anyway.
PLACE_BITS = 31


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def segments(texts: TextBatch, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first start, number of starts, anchor and content hash of every segment."""
    n, k = len(texts.data), min(ANCHOR_BYTES, length)
    if n >= 1 << PLACE_BITS:
        raise ValueError(f"a text of {n} bytes is longer than this step can place")
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    places = np.arange(n - k + 1)
    hashes = texts.hashes(places, places + k)
    smallest = _window_minimum(hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | places.astype(np.uint64), length - k + 1)
    anchor = (smallest & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    starts = np.arange(n - length + 1)
    owner = np.repeat(np.arange(texts.rows), np.diff(texts.offsets))[:len(starts)]
    inside = starts + length <= texts.offsets[owner + 1]
    starts, anchor, owner = starts[inside], anchor[inside], owner[inside]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    content = mix(texts.hashes(begin, begin + count + length - 1) + (anchor[first] - begin).astype(np.uint64))
    return owner[first], begin - texts.offsets[owner[first]], count, hashes[anchor[first]].view(np.int64), content.view(np.int64)


def _sorted(tuples: np.ndarray) -> np.ndarray:
    """``tuples`` by ``first``, then ``second``; as one number where both fit, which sorts much faster."""
    first, second = tuples["first"], tuples["second"]
    if not first.any():
        return tuples[np.argsort(second)]
    if max(first.max(), second.max()) < 1 << 32:
        return tuples[np.argsort(first << np.uint64(32) | second)]
    return tuples[np.lexsort((second, first))]


class SortedRuns:
    """A queue that gives tuples in order; beyond ``RUN_TUPLES`` they wait on disk as sorted runs."""

    def __init__(self) -> None:
        self.runs: list[np.ndarray] = []

    def push(self, tuples: np.ndarray) -> None:
        if not len(tuples):
            return
        tuples = _sorted(tuples)
        if self.runs or len(tuples) >= RUN_TUPLES:
            file = tempfile.TemporaryFile()
            tuples.tofile(file)
            file.flush()
            tuples = np.memmap(file, dtype=_TUPLE, mode="r", shape=len(tuples))
        self.runs.append(tuples)

    def blocks(self) -> Iterator[np.ndarray]:
        """All tuples in order, in blocks that end between different keys."""
        if len(self.runs) == 1:
            yield self.runs[0]
            return
        at, size = [0] * len(self.runs), max(1, RUN_TUPLES // max(1, len(self.runs)))
        while any(a < len(r) for a, r in zip(at, self.runs, strict=True)):
            # keys up to the smallest block end are complete once each run has given its part
            ends = [r[min(a + size, len(r)) - 1] for a, r in zip(at, self.runs, strict=True) if a < len(r)]
            bound = min((int(e["first"]), int(e["second"])) for e in ends)
            parts = []
            for i, run in enumerate(self.runs):
                low, high = at[i], len(run)
                while low < high:
                    middle = (low + high) // 2
                    if (int(run[middle]["first"]), int(run[middle]["second"])) <= bound:
                        low = middle + 1
                    else:
                        high = middle
                parts.append(np.asarray(run[at[i]:low]))
                at[i] = low
            yield _sorted(np.concatenate(parts))


def _array(n: int, dtype: type) -> np.ndarray:
    """Zeros for ``n`` places, on disk if they are many."""
    return np.zeros(n, dtype) if n < RUN_TUPLES else np.memmap(tempfile.TemporaryFile(), dtype=dtype, mode="w+", shape=n)


def _refine(queue: SortedRuns, ranks: np.ndarray) -> np.ndarray:
    """Set the ranks of the queued places, and return which of them share theirs.

    A rank is the number of places sorted before its group, so a group's parts
    are numbered on from its old rank and the other ranks stay as they are.
    """
    shared, last, carried = _array(len(ranks), bool), None, 0
    for block in queue.blocks():
        first, places = block["first"], np.arange(len(block))
        group = np.append(True, first[1:] != first[:-1])
        part = group | np.append(True, block["second"][1:] != block["second"][:-1])
        group_start = np.maximum.accumulate(np.where(group, places, 0))
        if last == int(first[0]):  # the group began in an earlier block
            group_start[first == first[0]] = -carried
        part_start = np.maximum.accumulate(np.where(part, places, 0))
        ranks[block["at"]] = first + (part_start - group_start).astype(np.uint64)
        shared[block["at"]] = ~(part & np.append(part[1:], True))
        last, carried = int(first[-1]), len(block) - int(group_start[-1])
    return shared


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place as one number, without a copy."""
    return np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,))


def _candidates(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places that can lie in a repeated string: a hash of the bytes around them occurs twice.

    Two tables of fixed size note which hashes were seen and which of them again;
    a collision only lets a place through to the sort.
    """
    words, parts, n = _words(data), min(4, length // 8), int(ends[-1])
    last = max(0, n - 8 * parts + 1)
    seen, again = np.zeros(1 << HASH_BITS, bool), np.zeros(1 << HASH_BITS, bool)

    def hashes(start: int) -> np.ndarray:
        stop = min(start + HASH_BLOCK, last)
        value = np.zeros(stop - start, np.uint64)
        for i in range(parts):
            value ^= words[start + 8 * i:stop + 8 * i]
            value *= np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(32)
        return (value >> np.uint64(64 - HASH_BITS - 8)).astype(np.uint32) & np.uint32((1 << HASH_BITS) - 1)

    for start in range(0, last, HASH_BLOCK):
        found = np.sort(hashes(start))
        again[found[1:][found[1:] == found[:-1]]] = True
        again[found[seen[found]]] = True
        seen[found] = True
    inside = _array(n, bool)
    for start in range(0, last, HASH_BLOCK):
        twice = again[hashes(start)]
        for i in range(parts):
            inside[start + 8 * i:start + 8 * i + len(twice)] |= twice
    return inside


def repeated_places(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Places in ``data`` whose next ``length`` (8 or more) bytes also start at another place.

    ``ends`` are the ends of the pieces that ``data`` holds; strings do not cross
    them.  Places with a rank of their own are settled and leave the sort, and so
    does every place whose string goes on at a settled one.
    """
    n, words = int(ends[-1]), _words(data)
    ranks, shared, size, step = _array(n, np.uint64), _candidates(data, ends, length), 8, 0
    while True:
        queue = SortedRuns()
        for start in range(0, n, RUN_TUPLES):
            places = start + np.flatnonzero(shared[start:start + RUN_TUPLES])
            places = places[places + size <= ends[np.searchsorted(ends, places, side="right")]]
            places = places[shared[places + step]]
            part = np.zeros(len(places), dtype=_TUPLE)
            part["at"] = places
            if step:
                part["first"], part["second"] = ranks[places], ranks[places + step]
            else:
                part["second"] = words[places]
            queue.push(part)
        shared = _refine(queue, ranks)
        if size == length:
            return shared
        step = min(size, length - size)  # the last two prefixes overlap
        size += step


def repeated_ranges(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id``, ``start`` and ``count`` of consecutive repeated strings."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                owner, *rest = segments(TextBatch(part.column("text")), length)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), *map(pa.array, rest)],
                                                 names=["doc_id", "start", "count", "anchor", "content"])

    cuts = stored(docs.mapInArrow(cut, "doc_id long, start long, count long, anchor long, content long"), "segments")
    # one row for equal segments, so neither copies nor a common passage meet in one task
    groups = (cuts.groupBy("anchor", "content")
              .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("doc_id", "start", "count")])
              .withColumn("varied", F.count("*").over(Window.partitionBy("anchor")) > 1))
    found = stored(groups.where("varied or copies > 1"), "repeated-segments")
    twins = cuts.join(found.where("copies > 1").select("anchor", "content").hint("shuffle_hash"), ["anchor", "content"], "left_semi")
    open_segments = (found.where("varied").groupBy("doc_id")
                     .agg(F.collect_list(F.struct("start", "count", "anchor")).alias("segments")))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("segments").is_valid())
            for doc_id, text, parts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "segments")), strict=True):
                data = (text or "").encode()
                yield pa.RecordBatch.from_pylist([
                    {"anchor": s["anchor"], "doc_id": doc_id, "start": s["start"], "bytes": data[s["start"]:s["start"] + s["count"] + length - 1]}
                    for s in parts], schema=pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary())]))

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as file:
            ids, starts, sizes = [], [], []
            for batch in batches:
                ids.append(batch.column("doc_id").to_numpy())
                starts.append(batch.column("start").to_numpy())
                for piece in batch.column("bytes").to_pylist():
                    file.write(piece)
                    sizes.append(len(piece))
            if not sizes:
                return
            file.flush()
            data = np.memmap(file, dtype=np.uint8, mode="r")
            ids, starts, sizes = np.concatenate(ids), np.concatenate(starts), np.array(sizes)
            ends = np.cumsum(sizes)
            again = repeated_places(data, ends, length)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], again.astype(np.int8), [0]])))
            begin, stop = edges[::2], edges[1::2]
            piece = np.searchsorted(ends, begin, side="right")
            yield pa.RecordBatch.from_arrays([pa.array(ids[piece]), pa.array(starts[piece] + begin - (ends - sizes)[piece]), pa.array(stop - begin)],
                                             names=["doc_id", "start", "count"])

    n_suffixes = found.where("varied").agg(F.sum(F.col("count") + length)).first()[0] or 0
    shards = max(1, -(-2 * n_suffixes // RUN_TUPLES))
    # a left join, so that Spark can use the same shuffle of the texts again when it removes the strings
    late = (docs.join(open_segments, "doc_id", "left").mapInArrow(texts, "anchor long, doc_id long, start long, bytes binary")
            .repartition(shards, "anchor").mapInArrow(sort_shard, "doc_id long, start long, count long"))
    return twins.select("doc_id", "start", "count").union(late)


def drop_repeated_bytes(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the bytes that stay."""
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ranges = repeated_ranges(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "ranges")), strict=True):
                data, kept, at, spans = (text or "").encode(), [], 0, 0
                for start, count in sorted((r["start"], r["count"]) for r in found or ()):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                    at = max(at, start + count + length - 1)
                kept.append(data[at:])
                left = b"".join(kept)
                out.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans, "kept": left})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return docs.join(ranges, "doc_id", "left").mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
