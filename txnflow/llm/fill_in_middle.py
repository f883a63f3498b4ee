"""Fill-in-the-middle training texts: documents with their middle moved to the end.

A text is made of units: runs of ASCII letters, and every other character by
itself.  Two cuts between units, drawn from a hash of ``doc_id``, divide it into
prefix, middle and suffix.  The output holds them behind the markers ``<P>``, ``<M>``
and ``<S>``, in the order prefix, suffix, middle (form ``psm``) or suffix, prefix,
middle (``spm``).  Texts that are empty or already hold a marker, and a share of the
others, keep their order (``plain``).

No task puts a text together in memory.  Texts travel as pieces of bounded length,
keyed by row and position in the output; a secondary sort brings the pieces of each
row into order, and readers stream over them.  Sorting the same pieces by part gives
the original text again, without another shuffle.

A null text counts as empty.  A null ``doc_id`` is hashed as an empty one.  Rows that
repeat a ``doc_id`` stay separate rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.text_arrays import TextBatch, slices
from txnflow.session import ship_package

MARKERS = {"prefix": b"<P>", "middle": b"<M>", "suffix": b"<S>"}
ORDERS = {"plain": ["prefix"], "psm": ["prefix", "suffix", "middle"], "spm": ["suffix", "prefix", "middle"]}
# Units in one piece of a text.
PIECE_UNITS = 10_000

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ROW = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers below 2 ** 32 that depend on the seed and the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in (0, 4, 8, 12)]


class _Units:
    """Where the units of a batch of texts begin."""

    def __init__(self, texts: pa.Array):
        self.batch = batch = TextBatch(texts)
        self.begins_character = (batch.data & 0xC0) != 0x80
        letter = _LETTER[batch.data]
        inside = np.zeros(len(letter), dtype=bool)
        inside[1:] = letter[1:] & letter[:-1]
        inside[batch.offsets[:-1][batch.offsets[:-1] < len(letter)]] = False
        starts = self.begins_character & ~inside
        self.counts = batch.per_text(starts)
        self.first = np.concatenate([[0], np.cumsum(self.counts)])
        self.starts = np.append(np.flatnonzero(starts), len(letter))

    def at(self, text: int, unit: int) -> int:
        """The byte where a text's unit begins; its end for the unit after the last."""
        return int(self.starts[self.first[text] + unit]) if unit < self.counts[text] else int(self.batch.offsets[text + 1])

    def characters(self, start: int, end: int) -> int:
        return int(np.count_nonzero(self.begins_character[start:end]))


def output_pieces(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Every document's output in pieces, sorted by ``row`` and ``position`` within partitions.

    ``row`` numbers the rows of ``docs``; ``n`` counts a text's units, ``prefix_chars`` and
    ``middle_chars`` characters (null for ``plain``).  ``pieces`` is the number of its pieces.
    """
    ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _cut(part, seed, plain_percent, spm_percent)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = rows.mapInArrow(cut, f"{_ROW}, pieces int, position int, piece binary")
    return pieces.repartition("row").sortWithinPartitions("row", "position")


def _cut(part: pa.RecordBatch, seed: int, plain_percent: int, spm_percent: int) -> pa.RecordBatch:
    texts = pc.fill_null(part.column("text"), "")
    units = _Units(texts)
    data, offsets = units.batch.data, units.batch.offsets
    marked = pc.match_substring_regex(texts, "<[PMS]>").to_pylist()
    out = []
    for i, (row, doc_id) in enumerate(zip(part.column("row").to_pylist(), part.column("doc_id").to_pylist(), strict=True)):
        n, draws = int(units.counts[i]), _draws(seed, doc_id)
        first, second = sorted(x % (n + 1) for x in draws[:2])
        if n == 0 or marked[i] or draws[2] % 100 >= 100 - plain_percent:
            form, ranges, lengths = "plain", {"prefix": (0, n)}, (None, None)
        else:
            form = "spm" if draws[3] % 100 < spm_percent else "psm"
            ranges = {"prefix": (0, first), "middle": (first, second), "suffix": (second, n)}
            a, b = units.at(i, first), units.at(i, second)
            lengths = units.characters(int(offsets[i]), a), units.characters(a, b)
        pieces = []
        for name in ORDERS[form]:
            begin, end = ranges[name]
            cuts = [*range(begin, end, PIECE_UNITS), end] if end > begin else [begin, end]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                text = data[units.at(i, a):units.at(i, b)].tobytes()
                pieces.append(MARKERS[name] + text if form != "plain" and k == 0 else text)
        out += [(row, doc_id, n, form, *lengths, len(pieces), k, piece) for k, piece in enumerate(pieces)]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    names = ["row", "doc_id", "n", "form", "prefix_chars", "middle_chars", "pieces", "position", "piece"]
    columns = zip(*out) if out else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def _streamed(pieces: DataFrame, name: str, start: Callable, finish: Callable, type_name: str) -> DataFrame:
    """Adds column ``name`` to sorted pieces: filled on a row's last piece, from a state that saw all its pieces."""
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, seen = None, 0
        for batch in batches:
            values = []
            for piece, total in zip(batch.column("piece").to_pylist(), batch.column("pieces").to_pylist(), strict=True):
                state = start() if seen == 0 else state
                state.update(piece)
                seen += 1
                values.append(finish(state) if seen == total else None)
                seen = 0 if seen == total else seen
            yield batch.append_column(name, pa.array(values, pa.binary() if type_name == "binary" else pa.string()))

    return pieces.mapInArrow(run, f"{schema}, {name} {type_name}")


def with_digest(pieces: DataFrame, name: str) -> DataFrame:
    """Adds the SHA-256 of all pieces of a row, in hex, on its last piece; other pieces get null."""
    return _streamed(pieces, name, hashlib.sha256, lambda state: state.hexdigest(), "string")


class _Joined(list):
    update = list.append


def joined_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole ``text``, for writers that need it in one value."""
    whole = _streamed(pieces, "whole", _Joined, b"".join, "binary").where("whole is not null")
    return whole.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.col("whole").cast("string").alias("text"))


def restored_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of the original texts, in order, from output pieces in order: markers tell the parts apart and go."""
    schema = pieces.schema.simpleString()[len("struct<"):-1]
    markers = list(MARKERS.values())

    def name_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            parts, texts = [], []
            for form, position, piece in zip(batch.column("form").to_pylist(), batch.column("position").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                part = 0 if position == 0 else part
                if form != "plain" and piece[:3] in markers:
                    part, piece = markers.index(piece[:3]), piece[3:]
                parts.append(part)
                texts.append(piece)
            at = batch.schema.get_field_index("piece")
            yield batch.set_column(at, "piece", pa.array(texts, pa.binary())).append_column("part", pa.array(parts, pa.int32()))

    return pieces.mapInArrow(name_parts, f"{schema}, part int").sortWithinPartitions("row", "part", "position")
