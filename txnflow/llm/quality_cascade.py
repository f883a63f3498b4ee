"""Quality rules that reject low-grade documents, cheapest rejection first.

Every rule looks at the whole text.  A task times each rule on the first
documents it reads, notes the share it rejects, and then applies the rules in
order of rejections per second; a document that one rule rejects is not shown
to the next.  The order only decides how much work is done: a document is kept
when no rule rejects it, whatever the order.

Nulls count as empty texts, repeated rows are judged one by one, and an empty
table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.text_arrays import TextBatch, mix, slices, windows
from txnflow.session import ship_package

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER = _UPPER.copy()
_LETTER[97:123] = True

# Documents a task measures before it fixes the order of the rules.
SAMPLE_DOCUMENTS = 200


def repeated_word_counts(batch: TextBatch, size: int = 3) -> np.ndarray:
    """Words of each text inside a ``size``-word window that the text holds twice or more."""
    texts = batch.words[2]
    found, first = windows(batch.word_hashes(), texts, size)
    own = mix(found + texts[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    ranked = own[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(own), dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    covered = np.zeros(len(texts), dtype=bool)
    for i in range(size):
        covered[first[repeated] + i] = True
    return np.bincount(texts[covered], minlength=batch.rows).astype(np.int64)


def duplicate_line_counts(batch: TextBatch) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of the text."""
    starts, ends, texts = batch.lines
    filled = np.concatenate([[0], np.cumsum(~batch.white, dtype=np.int64)])
    worded = filled[ends] > filled[starts]
    texts = texts[worded]
    own = mix(batch.hashes(starts[worded], ends[worded]) + texts.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(own)
    again = own[order][1:] == own[order][:-1]
    return np.bincount(texts[order][1:][again], minlength=batch.rows).astype(np.int64)


def word_char_counts(batch: TextBatch) -> np.ndarray:
    """Code points inside words: bytes that are neither white space nor UTF-8 continuations."""
    return batch.per_text(~batch.white & ((batch.data & 0xC0) != 0x80))


def symbol_counts(batch: TextBatch) -> np.ndarray:
    return batch.per_text(_SYMBOL[batch.data])


def too_short(batch: TextBatch) -> np.ndarray:
    """Fewer than 50 words."""
    return batch.word_counts < 50


def repetitive(batch: TextBatch) -> np.ndarray:
    """More than half of the words lie in repeated three-word windows."""
    return 100 * repeated_word_counts(batch) > 50 * batch.word_counts


def symbol_heavy(batch: TextBatch) -> np.ndarray:
    """More than one markup or currency symbol for every ten words."""
    return 10 * symbol_counts(batch) > batch.word_counts


def shouting(batch: TextBatch) -> np.ndarray:
    """More than half of the Latin letters are capitals."""
    return 2 * batch.per_text(_UPPER[batch.data]) > batch.per_text(_LETTER[batch.data])


def same_lines(batch: TextBatch) -> np.ndarray:
    """More than half of the lines with words repeat an earlier line."""
    starts, ends, texts = batch.lines
    filled = np.concatenate([[0], np.cumsum(~batch.white, dtype=np.int64)])
    worded = np.bincount(texts[filled[ends] > filled[starts]], minlength=batch.rows)
    return 2 * duplicate_line_counts(batch) > worded


Rule = Callable[[TextBatch], np.ndarray]
BASE_RULES: tuple[Rule, ...] = (too_short, repetitive)
VERDICT_RULES: tuple[Rule, ...] = (symbol_heavy, shouting, same_lines)


@dataclass
class Cascade:
    """Rules in the order of rejections per second, as measured on a task's first documents."""

    rules: tuple[Rule, ...]
    measured: int = 0
    seconds: np.ndarray | None = None
    rejected: np.ndarray | None = None

    def kept(self, batch: TextBatch) -> np.ndarray:
        """True for the texts that no rule rejects."""
        return self._measure(batch) if self.measured < SAMPLE_DOCUMENTS else self._apply(batch)

    def _measure(self, batch: TextBatch) -> np.ndarray:
        """Apply every rule to every text and add up what each costs and rejects."""
        if self.seconds is None:
            self.seconds, self.rejected = np.zeros(len(self.rules)), np.zeros(len(self.rules))
        kept = np.ones(batch.rows, dtype=bool)
        for i, rule in enumerate(self.rules):
            start = time.perf_counter()
            fails = rule(TextBatch(batch.texts))
            self.seconds[i] += time.perf_counter() - start
            self.rejected[i] += fails.sum()
            kept &= ~fails
        self.measured += batch.rows
        if self.measured >= SAMPLE_DOCUMENTS:
            gain = self.rejected / np.maximum(self.seconds, 1e-9)
            self.rules = tuple(self.rules[i] for i in np.argsort(-gain, kind="stable"))
        return kept

    def _apply(self, batch: TextBatch) -> np.ndarray:
        kept = np.ones(batch.rows, dtype=bool)
        alive = batch
        for rule in self.rules:
            fails = rule(alive)
            if fails.any():
                kept[np.flatnonzero(kept)[fails]] = False
                alive = alive.take(~fails)
            if not alive.rows:
                break
        return kept


def keep_good_documents(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + VERDICT_RULES) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(rules)
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(cascade.kept(TextBatch(part.column(text)))))

    return docs.mapInArrow(judge, docs.schema)


REPORT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its measurements and the cascade's verdict.

    ``base_failed`` marks texts of fewer than 50 words or with more than half
    of their words in repeated windows.  Only the others go through the
    cascade of further rules; ``kept`` is true when none rejects them.
    """
    ship_package(docs.sparkSession)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cascade = Cascade(VERDICT_RULES)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = TextBatch(part.column("text"))
                n_words, n_repeat = texts.word_counts, repeated_word_counts(texts)
                failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
                kept = ~failed
                if kept.any():
                    kept[kept] = cascade.kept(texts.take(kept))
                numbers = [n_words, word_char_counts(texts), symbol_counts(texts), duplicate_line_counts(texts), n_repeat, failed, kept]
                names = [x.split()[0] for x in REPORT.split(", ")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *map(pa.array, numbers)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, REPORT)
