"""Encoding and decoding of texts with a SentencePiece BPE vocabulary.

The encoder uses a prefix table.  For every prefix of a word there is exactly
one token that can stand last in its encoding: an automaton finds the
vocabulary entries that end at the position, and the right one is the entry
that the last token of the remaining prefix may precede, which means that the
merges would never join the two across their border.  The ids are then read off
backwards from the end of the word.

No vocabulary entry but runs of spaces holds a space after its first character,
so a text is encoded word by word, and each worker remembers the words that it
has met.  Spaces before a word beyond the first, whose pieces all have the same
rank, are merged directly.

The model must be a BPE model with the identity normaliser, a leading dummy
space and byte fallback; other models are refused.  A null text is encoded as
an empty one, to no ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txnflow.llm.text_arrays import slices
from txnflow.session import ship_package

SPACE = "▁"
# Words a worker remembers; when they are reached, only words met again since the last time stay.
REMEMBERED_WORDS = 400_000
_SEGMENT = re.compile(" *[^ ]+| +")


class Vocabulary:
    """Pieces of a model with the merges that build each of them."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        self.byte_ids = [0] * 256
        self.score: dict[str, float] = {}
        self.id: dict[str, int] = {}
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.score[piece], self.id[piece] = model.get_score(i), i
        if not any(self.byte_ids) or model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE}{SPACE}a{SPACE}":
            raise ValueError("the model needs byte fallback, a dummy prefix and the identity normaliser")
        if any(SPACE in piece[1:] and piece.strip(SPACE) for piece in self.id):
            raise ValueError("the model has pieces that span words")
        self.surface = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([value])
        for i in range(size):
            if model.is_control(i):
                self.surface[i] = b""
            elif model.is_unknown(i):
                self.surface[i] = " ⁇ ".encode()

    def merge(self, text: str) -> tuple[list[str], dict[str, tuple[str, str]]]:
        """Join neighbours by best score, leftmost first; also how each joined piece came about."""
        parts, made = list(text), {}
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts, made
            joined = parts[at] + parts[at + 1]
            made[joined] = (parts[at], parts[at + 1])
            parts[at:at + 2] = [joined]

    def merge_long(self, text: str) -> list[str]:
        """The parts that ``merge`` leaves of a long text, found with a queue of possible merges."""
        n = len(text)
        size, following, before = [1] * n, list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[float, int, int, int]] = []

        def offer(i: int) -> None:
            j = following[i]
            if j < n:
                score = self.score.get(text[i:i + size[i] + size[j]])
                if score is not None:
                    heappush(waiting, (-score, i, size[i], size[j]))

        for i in range(n):
            offer(i)
        while waiting:
            _, i, left, right = heappop(waiting)
            j = following[i]
            if size[i] != left or j >= n or size[j] != right:
                continue  # one of the two has been merged since
            size[i], size[j], following[i] = left + right, 0, following[j]
            if following[i] < n:
                before[following[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [text[i:i + size[i]] for i in range(n) if size[i]]


class Encoder:
    """Word encoder by prefix table; ids are kept as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.automaton = ahocorasick.Automaton()
        self.borders: dict[int, tuple[list, list] | None] = {}
        self.lengths = [len(piece) for piece in vocabulary.pieces]
        for piece, i in vocabulary.id.items():
            if piece.strip(SPACE) or piece == SPACE:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _border(self, number: int) -> tuple[list, list] | None:
        """What stands at a piece's right and left border while its merges run, with the time of each.

        A time is the lowest score that had to be merged before; higher scores come first.
        None for an entry that its own merges never produce.
        """
        if number in self.borders:
            return self.borders[number]
        piece, found = self.vocabulary.pieces[number], None
        parts, made = self.vocabulary.merge(piece)
        if len(parts) == 1:
            time: dict[str, float] = {}

            def at(x: str) -> float:
                if x not in time:
                    time[x] = min(self.vocabulary.score[x], at(made[x][0]), at(made[x][1])) if x in made else float("inf")
                return time[x]

            found = ([], [])
            for side, steps in ((1, found[0]), (0, found[1])):
                x = piece
                steps.append((at(x), x))
                while x in made:
                    x = made[x][side]
                    steps.append((at(x), x))
                steps.reverse()
        self.borders[number] = found
        return found

    def _may_precede(self, left: int, right: int) -> bool:
        """Whether the merges of ``left`` and ``right``, side by side, never join across their border.

        ``left`` is 0 where ``right`` starts the word or follows an unknown character.
        """
        second = self._border(right)
        if second is None or not left:
            return second is not None
        first = self._border(left)
        ends, starts = first[0], second[1]
        score, i, j = self.vocabulary.score, 0, 0
        while True:
            across = score.get(ends[i][1] + starts[j][1])
            next_left = ends[i + 1][0] if i + 1 < len(ends) else -float("inf")
            next_right = starts[j + 1][0] if j + 1 < len(starts) else -float("inf")
            # at equal scores the leftmost pair is merged first
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -float("inf"):
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def word(self, word: str) -> list[int]:
        """Ids of one word, which may start with a space mark."""
        # last[n]: the last token of the first n characters; 0 after a character outside the
        # vocabulary, which nothing joins (id 0 is the unknown piece and never encodes text)
        last = [0] * (len(word) + 1)
        lengths, compatible = self.lengths, self.compatible
        for end, piece in self.automaton.iter(word):  # at each end, longer pieces come first
            end += 1
            if last[end]:
                continue
            before = last[end - lengths[piece]]
            pair = before << 20 | piece
            fits = compatible.get(pair)
            if fits is None:
                fits = compatible[pair] = self._may_precede(before, piece)
            if fits:
                last[end] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= lengths[piece]
            else:
                ids.extend(self.vocabulary.byte_ids[b] for b in reversed(word[end - 1].encode()))
                end -= 1
        ids.reverse()
        return ids

    def segment(self, segment: str) -> bytes:
        """Packed ids of a word with the space marks before it."""
        packed = self.earlier.get(segment)
        if packed is not None:
            self.known[segment] = packed
            return packed
        if len(self.known) >= REMEMBERED_WORDS:
            self.known, self.earlier = {}, self.known
        if len(self.compatible) >= 5 * REMEMBERED_WORDS:
            self.compatible.clear()
        if segment.startswith(SPACE * 2) or segment == SPACE:
            body = segment.lstrip(SPACE)
            spaces = len(segment) - len(body) - bool(body)
            ids = self.word(SPACE + body) if body else []
            ids = self._space_ids(spaces, ids)
        else:
            ids = self.word(segment)
        packed = self.known[segment] = array("i", ids).tobytes()
        return packed

    def _space_ids(self, count: int, following: list[int]) -> list[int]:
        """Ids of ``count`` spaces before ``following``; a space that its word left single joins the run."""
        if following and following[0] == self.vocabulary.id[SPACE]:
            count, following = count + 1, following[1:]
        return [self.vocabulary.id[part] for part in self.vocabulary.merge_long(SPACE * count)] + following

    def text(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if not text:
            return b""
        segment = self.segment
        if "\n" not in self.vocabulary.id:
            # no piece holds a line break, so each line is encoded alone
            lines, line_break = text.split("\n"), np.int32(self.vocabulary.byte_ids[10]).tobytes()
        else:
            lines, line_break = [text], b""
        out = []
        for i, line in enumerate(lines):
            if i:
                out.append(line_break)
            if SPACE in line:
                line = line.replace(SPACE, " ")
            if not i:
                line = " " + line
            if "  " in line or line.endswith(" "):
                words = [x.replace(" ", SPACE) for x in _SEGMENT.findall(line)]
            else:
                first, *words = line.split(" ")
                words = [SPACE + word for word in words]
                if first:
                    words.insert(0, first)
            known = self.known
            out.extend([known.get(word) or segment(word) for word in words])
        return b"".join(out)


class Decoder:
    """Ids back to text, as the vocabulary's own library decodes them."""

    def __init__(self, vocabulary: Vocabulary):
        self.surface = pa.array(vocabulary.surface, pa.large_binary())
        self.pieces = vocabulary.pieces
        self.spaced = np.array([piece.startswith(SPACE) for piece in vocabulary.pieces])
        self.bytes_from = min(i for i in vocabulary.byte_ids)
        self.bytes_to = max(i for i in vocabulary.byte_ids)

    def texts(self, ids: pa.LargeListArray) -> pa.Array:
        """One text for each list of ids."""
        _, offsets, data = self.surface.take(ids.values).buffers()
        # the pieces lie one after another, so a text is the bytes from its first piece to its last
        bounds = np.frombuffer(offsets, dtype=np.int64)[ids.offsets.to_numpy()]
        joined = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds.tobytes()), data])
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:  # bytes that make no character
            texts = pa.array([self._repaired(row) for row in ids.to_pylist()], pa.large_string())
        starts, values = ids.offsets.to_numpy(), ids.values.to_numpy()
        dummy = np.zeros(len(ids), dtype=bool)
        filled = starts[:-1] < starts[1:]
        dummy[filled] = self.spaced[values[starts[:-1][filled]]]
        return pc.if_else(pa.array(dummy), pc.utf8_slice_codeunits(texts, 1), texts)

    def _repaired(self, ids: Iterable[int]) -> str:
        """Text of ids whose byte pieces are not all valid UTF-8; each stray byte becomes U+FFFD."""
        out, run = [], bytearray()

        def flush() -> None:
            at = 0
            while at < len(run):
                for size in (1, 2, 3, 4):
                    try:
                        out.append(run[at:at + size].decode())
                    except UnicodeDecodeError:
                        continue
                    break
                else:
                    size = 1
                    out.append("�")
                at += size
            run.clear()

        for i in ids:
            if self.bytes_from <= i <= self.bytes_to:
                run += self.surface[i].as_py()
            else:
                flush()
                out.append(self.surface[i].as_py().decode())
        flush()
        return "".join(out)


_loaded: dict[str, tuple[Encoder, Decoder]] = {}


def codec(model_file: str) -> tuple[Encoder, Decoder]:
    """The worker's encoder and decoder of a model, loaded once for all its tasks."""
    if model_file not in _loaded:
        vocabulary = Vocabulary(model_file)
        _loaded[model_file] = Encoder(vocabulary), Decoder(vocabulary)
    return _loaded[model_file]


def encoded(encoder: Encoder, texts: pa.Array) -> pa.LargeListArray:
    """The ids of each text."""
    packed = [encoder.text(text) if text else b"" for text in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed], dtype=np.int64)])
    return pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), dtype=np.int32))


def encode_and_decode(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids``, the token ids of ``text``, and ``decoded``, the text that they stand for.

    ``model_file`` is a path that every executor can open.
    """
    ship_package(docs.sparkSession)
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = codec(model_file)
        for batch in batches:
            for part in slices(batch, text):
                ids = encoded(encoder, part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids.cast(pa.list_(pa.int32())), decoder.texts(ids).cast(pa.string())], names=[*kept, "ids", "decoded"])

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema, *added]))
