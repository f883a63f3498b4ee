"""Passages that documents share with small changes, found by collinear chaining.

1. Seeds are all runs of four words (A-Z folded).  Among 40 words of which eight
   are changed, at least five seeds stay as they were.
2. All places of a seed in different documents are linked, so a passage is found in
   each earlier document that holds it.  Time and disk grow with the square of the
   number of documents that hold a line; memory doesn't.
   For large corpora with many repeated lines, ``every_place=False`` links less.  An
   occurrence is then linked with each of the last ``HOLDERS`` documents before it
   while there are no more, and otherwise with the first and the latest one, further
   places in one document with the first one only.  Runs of ``LONG_WORDS`` are linked
   in the same way: where parts of a common passage stand in many documents, they
   lead to those that hold more of it.  A changed copy can be missed where each of its
   seeds has more holders than that and none of the linked ones holds enough of it.
3. The seeds of a pair are chained in the order of both documents.  A chain
   gains for each seed and pays for the gaps between them; a Fenwick tree gives
   the best chain that can go on at a seed.  Of seeds in a row every
   eighth and the last one count.
4. Chains are aligned word by word, extended at both ends, and kept when at
   least ``min_words`` long and similar in ``percent`` of their words.  Of others,
   the longest part that is similar enough is kept.  With all places linked, the seeds
   of each single shift are tried as a chain too, where no passage was found yet.

Each row is a passage of ``doc_id``, with the place in ``source_id`` that it
repeats; both ends count words, the second one exclusive.  Repeats inside one
document are not reported.  Null, empty and short texts have no passages.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnflow.llm.stored import stored
from txnflow.llm.text_arrays import TextBatch, mix, slices, windows
from txnflow.session import ship_package

SEED_WORDS = 4
LONG_WORDS = 32
HOLDERS = 16
GAIN, GAP_COST = 5.0, 0.08
BLOCK_ROWS = 1 << 20
HASH_BITS = 40  # of a seed within its part
PART_BYTES = 1 << 22  # text whose seeds one part holds; some 20 MB of seeds once unpacked
KNOWN_PARTS = 1 << 16  # remembered at a time, some 20 MB
_PASSAGE = "doc_id long, start long, end long, source_id long, source_start long, source_end long, n_same long"


def long_runs(hashes: np.ndarray, texts: np.ndarray, spacing: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of runs of ``LONG_WORDS``, at least one of any ``spacing`` in a row and the same ones in equal stretches."""
    found, first = windows(hashes, texts, LONG_WORDS)
    if len(found) < spacing:
        return found, first
    n = len(found) - spacing + 1
    least, at = found[:n], np.zeros(n, np.int64)
    for i in range(1, spacing):
        at[found[i:n + i] < least] = i
        least = np.minimum(least, found[i:n + i])
    taken = np.zeros(len(found), bool)
    taken[np.arange(n) + at] = True
    chosen = np.flatnonzero(taken)
    # stretches that reach into another text choose by its words too, so the edges of texts keep all runs
    edge = np.flatnonzero(np.diff(texts[first])) + 1
    near = np.unique(np.clip((np.concatenate([[0], edge, [len(found)]])[:, None] + np.arange(-spacing, spacing)).ravel(), 0, len(found) - 1))
    chosen = np.union1d(chosen, near)
    return found[chosen], first[chosen]


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes as the largest one takes, equal bytes of all side by side, where they compress well."""
    width = max(1, -(-int(numbers.max(initial=0)).bit_length() // 8))
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` took."""
    columns = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((columns.shape[1], 8), np.uint8)
    numbers[:, :data[0]] = columns.T
    return numbers.view("<u8").ravel().astype(np.int64)


def steps(numbers: np.ndarray) -> np.ndarray:
    """Differences between neighbours, turned into numbers from 0."""
    step = np.diff(numbers, prepend=0)
    return (step << 1) ^ (step >> 63)


def summed(numbers: np.ndarray) -> np.ndarray:
    """The numbers that ``steps`` took."""
    return np.cumsum((numbers >> 1 & 0x7FFFFFFFFFFFFFFF) ^ -(numbers & 1))


def blocks(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Rows of numbers, packed into one row for each part and ``BLOCK_ROWS`` rows or so; the first column is the part."""
    open_block, n = [], 0
    for arrays in itertools.chain(found, [None]):
        if arrays is not None:
            open_block.append(arrays)
            n += len(arrays[0])
        if n and (arrays is None or n >= BLOCK_ROWS):
            part, *columns = (np.concatenate(x) for x in zip(*open_block, strict=True))
            order = np.argsort(part.astype(np.min_scalar_type(int(part.max()))), kind="stable")  # small numbers sort faster
            used, first = np.unique(part[order], return_index=True)
            rows = np.split(order, first[1:])
            packs = [pa.array([packed(steps(column[at])) for at in rows], pa.binary()) for column in columns]
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int64)), *packs],
                                             names=["part", *(f"c{i}" for i in range(len(columns)))])
            open_block, n = [], 0


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns that ``blocks`` packed, one part at a time, from blocks sorted by part."""
    rows = ((batch.column("part")[i].as_py(), [summed(unpacked(column[i].as_py())) for column in batch.columns[1:]]) for batch in batches for i in range(batch.num_rows))
    for _, group in itertools.groupby(rows, key=lambda row: row[0]):
        yield [np.concatenate(x) for x in zip(*(columns for _, columns in group), strict=True)]


def order_by(*columns: np.ndarray) -> np.ndarray:
    """The order of rows by the first column, then by the next ones; columns that fit into one number are sorted as one, which is faster."""
    keys, room = [], 0
    for column in columns if len(columns[0]) else ():
        least = int(column.min())
        bits = (int(column.max()) - least).bit_length()
        if keys and bits <= room:
            keys[-1] = keys[-1] << bits | column - least
        else:
            keys.append(column - least if bits < 64 else column)
            room = 63
        room -= bits
    return np.lexsort(keys[::-1]) if len(keys) > 1 else np.argsort(keys[0] if keys else columns[0])


def links(seed: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of places that hold one seed, from occurrences sorted by seed, document and place: both documents, and both places in one number."""
    new_seed = np.concatenate([[True], seed[1:] != seed[:-1]])
    new_doc = new_seed | np.concatenate([[True], doc[1:] != doc[:-1]])
    holders = np.flatnonzero(new_doc)
    holder = np.cumsum(new_doc) - 1
    first = holder[np.flatnonzero(new_seed)][np.cumsum(new_seed) - 1]
    before = holder - first
    own, source = [], []
    for back in range(1, HOLDERS + 1):
        at = np.flatnonzero(new_doc & (before >= back) & ((before <= HOLDERS) | (back == 1)))
        own.append(at)
        source.append(holders[holder[at] - back])
    at = np.flatnonzero((before > HOLDERS) | (~new_doc & (before > 0)))
    own, source = np.concatenate([*own, at]), np.concatenate([*source, holders[first[at]]])
    places = place[source] << 32 | place[own] << 1 | seed[own] & 1
    return doc[own], doc[source], places


def all_links(seed: np.ndarray, doc: np.ndarray, place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """All pairs of places in different documents that hold one seed, in the form of ``links``, about ``BLOCK_ROWS`` at a time."""
    at, back, n = np.arange(len(seed)), 0, 0
    own, source = [], []
    while len(at):
        back += 1
        at = at[at >= back]
        at = at[seed[at] == seed[at - back]]
        own.append(at[doc[at] != doc[at - back]])
        source.append(own[-1] - back)
        n += len(own[-1])
        if n >= BLOCK_ROWS or not len(at):
            later, earlier = np.concatenate(own), np.concatenate(source)
            yield doc[later], doc[earlier], place[earlier] << 32 | place[later] << 1
            own, source, n = [], [], 0


def linked_places(seed: np.ndarray, doc: np.ndarray, place: np.ndarray, parts: int, every_place: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """The links between the occurrences of one part's seeds, with the part that each pair of documents belongs to."""
    order = np.argsort(seed)
    again = np.diff(seed[order]) == 0
    order = order[np.concatenate([again, [False]]) | np.concatenate([[False], again])]
    number = np.cumsum(np.diff(seed[order], prepend=0) != 0)  # smaller than the seeds, in the same order
    order = order[order_by(number, doc[order], place[order])]
    if not len(order):
        return
    seed, doc, place = seed[order], doc[order], place[order]
    for own, source, places in all_links(seed, doc, place) if every_place else [links(seed, doc, place)]:
        order = order_by(own, source, places >> 32, places & 0xFFFFFFFF)
        own, source, places = own[order], source[order], places[order]
        # all links are as many as the square of the text, and so are their parts, which keeps each of them small
        pair, n = (own.view(np.uint64) ^ mix(source.view(np.uint64)), parts * parts) if every_place else (own.view(np.uint64), parts)
        yield (mix(pair) % np.uint64(n)).astype(np.int64), own, source, places & 0xFFFFFFFF, (places >> 32) - ((places & 0xFFFFFFFF) >> 1)


def spaced(doc: np.ndarray, source: np.ndarray, own: np.ndarray, shift: np.ndarray, fewest: int) -> pa.RecordBatch:
    """Pairs of documents with at least ``fewest`` common seeds, from the links that ``linked_places`` gives.

    Of seeds that follow each other word by word in both documents every eighth
    and the last one stay; each is one number, the place in the source above 32 bits.
    """
    order = order_by(doc, source)
    doc, source, own, shift = doc[order], source[order], own[order], shift[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(source) != 0)])[:len(doc)])
    long = own & 1 == 1
    total = np.add.reduceat(np.where(long, LONG_WORDS - SEED_WORDS + 1, 1), first) if len(first) else first
    enough = total >= fewest
    pair = np.repeat(np.where(enough, np.cumsum(enough) - 1, -1), np.diff(np.append(first, len(doc))))
    used = pair >= 0
    pair, own, shift, long = pair[used], own[used] >> 1, shift[used], long[used]
    within = np.arange(LONG_WORDS - SEED_WORDS + 1)
    pair, own, shift = (np.concatenate([x[~long], (x[long][:, None] + step).ravel()]) for x, step in ((pair, 0 * within), (own, within), (shift, 0 * within)))
    order = order_by(pair, shift, own)
    pair, own, shift = pair[order], own[order], shift[order]
    new = np.concatenate([[True], (np.diff(pair) != 0) | (np.diff(shift) != 0) | (np.diff(own) != 0)])[:len(pair)]
    pair, own, shift = pair[new], own[new], shift[new]
    ends = np.concatenate([(np.diff(pair) != 0) | (np.diff(shift) != 0) | (np.diff(own) != 1), [True]])[:len(pair)]
    starts = np.flatnonzero(np.concatenate([[True], ends[:-1]])[:len(pair)])
    number = np.arange(len(pair)) - np.repeat(starts, np.diff(np.append(starts, len(pair))))
    kept = (number % 8 == 0) | ends
    bounds = np.searchsorted(pair[kept], np.arange(int(enough.sum()) + 1)).astype(np.int32)
    seeds = pa.ListArray.from_arrays(pa.array(bounds), pa.array((own + shift << 32 | own)[kept]))
    return pa.RecordBatch.from_arrays([pa.array(doc[first][enough]), pa.array(source[first][enough]), seeds], names=["doc_id", "source_id", "seeds"])


def chains(places: np.ndarray) -> list[np.ndarray]:
    """Disjoint chains of seeds, best first; ``places`` has a row (source, own) for each seed."""
    places = places[np.lexsort((-places[:, 1], places[:, 0]))]
    step = np.diff(places, axis=0)
    if len(places) > 1 and (step[:, 0] == step[:, 1]).all() and 2 * GAP_COST * step[:, 0].max() < GAIN:
        return [places]  # each seed gains more than the gap before it costs
    rank = {own: i + 1 for i, own in enumerate(sorted(set(places[:, 1].tolist())))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)
    size, score, previous = len(tree), [], []
    for i, (source, own) in enumerate(places.tolist()):
        # gap costs are linear, so scores are stored as if every chain reached the end
        best, at = (0.0, -1), rank[own] - 1
        paid = GAP_COST * (source + own)
        while at:
            if tree[at] > best:
                best = tree[at]
            at &= at - 1
        goes_on = best[1] >= 0 and best[0] - paid > 0
        score.append(GAIN + (best[0] - paid if goes_on else 0.0))
        previous.append(best[1] if goes_on else -1)
        at, new = rank[own], (score[i] + paid, i)
        while at < size:
            if new > tree[at]:
                tree[at] = new
            at += at & -at
    used, found = [False] * len(places), []
    for i in sorted(range(len(places)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = previous[i]
        if len(chain) > 1:
            found.append(places[chain[::-1]])
    return found


def straight_chains(places: np.ndarray) -> list[np.ndarray]:
    """The seeds of each shift between both documents, which no word put in or left out separates."""
    shift = places[:, 1] - places[:, 0]
    places = places[np.lexsort((places[:, 1], shift))]
    return [x for x in np.split(places, np.flatnonzero(np.diff(np.sort(shift))) + 1) if len(x) > 1]


def _gap(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Equal words when the shorter stretch is aligned with the longer one by a single gap, and the words before that gap."""
    return _short_gap(a.tobytes(), b.tobytes()) if len(a) + len(b) < 100 else _find_gap(a, b)


@lru_cache(1 << 14)
def _short_gap(a: bytes, b: bytes) -> tuple[int, int]:
    """``_gap`` of short stretches, which repeated lines bring again and again."""
    return _find_gap(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16))


def _find_gap(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    n = min(len(a), len(b))
    left, right = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    np.cumsum(a[:n] == b[:n], out=left[1:])
    np.cumsum((a[len(a) - n:] == b[len(b) - n:])[::-1], out=right[1:])
    total = left + right[::-1]
    before = int(total.argmax())
    return int(total[before]), before


def _extension(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two stretches go on alike in each, and their equal words; up to two words may be put in or left out at a time."""
    i = j = total = 0
    while True:
        n = min(len(a) - i, len(b) - j)
        # an equal word gains 1 and another one costs 3, so the best end is before one of the others, or the last one
        other = (a[i:i + n] != b[j:j + n]).nonzero()[0]
        score = other - np.arange(0, 4 * len(other), 4)
        others = int(score.argmax()) if len(other) else 0
        length = int(other[others]) if len(other) else n
        if len(other) and n - 4 * len(other) > score[others]:
            others, length = len(other), n
        i, j, total = i + length, j + length, total + length - others
        next_a, next_b = a[i:i + 5].tolist(), b[j:j + 5].tolist()
        for skip_a, skip_b in ((1, 1), (1, 0), (0, 1), (2, 0), (0, 2), (2, 1), (1, 2), (2, 2)):
            x = next_a[skip_a:skip_a + 3]
            if len(x) == 3 and x == next_b[skip_b:skip_b + 3]:
                i, j = i + skip_a, j + skip_b
                break
        else:
            return i, j, total


def turns(chain: np.ndarray) -> list[list[int]]:
    """The seeds on both sides of each gap, and the last one; what lies between others is compared as one stretch."""
    shift = chain[:, 1] - chain[:, 0]
    gap = shift[1:] != shift[:-1]
    kept = np.ones(len(chain), bool)
    kept[:-1] = gap
    kept[1:-1] |= gap[:-1]
    return chain[kept].tolist()


def align(chain: np.ndarray, stops: list[list[int]], source: np.ndarray, own: np.ndarray) -> tuple[int, int, int, int, int]:
    """Start and end in ``own``, start and end in ``source`` and the number of equal words; ``stops`` are the chain's turns."""
    s, o = (int(x) for x in chain[0])
    before_s, before_o, same = _extension(source[:s][::-1], own[:o][::-1])
    source_start, own_start = s - before_s, o - before_o
    for next_s, next_o in stops:
        a, b = source[s:next_s], own[o:next_o]
        same += int(np.count_nonzero(a == b)) if len(a) == len(b) else _gap(a, b)[0]
        s, o = next_s, next_o
    after_s, after_o, more = _extension(source[s:], own[o:])
    return own_start, o + after_o, source_start, s + after_s, same + more


def longest_part(same: np.ndarray, percent: int) -> tuple[int, int]:
    """Start and end of the longest stretch in which at least ``percent`` of the flags are set."""
    total = np.concatenate([[0], np.cumsum(100 * same - percent)])
    starts = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int((np.arange(len(total)) - starts).argmax())
    return int(starts[end]), end


def similar_part(stops: list[tuple[int, int]], source: np.ndarray, own: np.ndarray, percent: int) -> tuple[int, int, int, int, int]:
    """The longest part of two stretches with ``percent`` equal words, as ``align`` gives it; they are aligned at ``stops``, the last of which are their ends."""
    s = o = length = 0
    flags, gaps = [], []
    for next_s, next_o in stops:
        a, b = source[s:next_s], own[o:next_o]
        if len(a) == len(b):
            flags.append(a == b)
        else:
            n, (_, before) = min(len(a), len(b)), _gap(a, b)
            flags += [a[:before] == b[:before], np.zeros(abs(len(a) - len(b)), bool), a[len(a) - n + before:] == b[len(b) - n + before:]]
            gaps.append((length + before, len(a) - len(b)))
        length += max(len(a), len(b))
        s, o = next_s, next_o
    same = np.concatenate(flags)
    start, end = longest_part(same, percent)
    places = []
    for at in (start, end):
        passed = [(min(max(at - first, 0), abs(gap)), gap > 0) for first, gap in gaps]
        places.append((at - sum(n for n, in_source in passed if in_source), at - sum(n for n, in_source in passed if not in_source)))
    (own_start, source_start), (own_end, source_end) = places
    return own_start, own_end, source_start, source_end, int(np.count_nonzero(same[start:end]))


def passage(chain: np.ndarray, source: np.ndarray, own: np.ndarray, min_words: int, percent: int, known: dict[int, tuple[int, ...]]) -> tuple[int, int, int, int, int] | None:
    """The passage that a chain leads to, or None if it is too short or too different.

    Where the chain as a whole is too different, its longest similar part counts,
    at most ``min_words`` beyond its ends.  ``known`` keeps those parts for chains
    with the same words around them, as repeated lines have.
    """
    stops = turns(chain)

    def is_enough(start: int, end: int, source_start: int, source_end: int, same: int) -> bool:
        return end - start >= min_words and 100 * same >= percent * max(end - start, source_end - source_start)

    if is_enough(*(found := align(chain, stops, source, own))):
        return found
    (s, o), (last_s, last_o) = chain[0].tolist(), stops[-1]
    back, on = min(s, o, min_words), min(len(source) - last_s, len(own) - last_o, min_words + SEED_WORDS)
    s, o = s - back, o - back
    near_source, near_own = source[s:last_s + on], own[o:last_o + on]
    stops = [(x - s, y - o) for x, y in [*stops, (last_s + on, last_o + on)]]
    key = hash((near_source.tobytes(), near_own.tobytes(), *stops))
    if key not in known:
        if len(known) >= KNOWN_PARTS:
            known.clear()
        known[key] = similar_part(stops, near_source, near_own, percent)
    start, end, source_start, source_end, same = known[key]
    found = o + start, o + end, s + source_start, s + source_end, same
    return found if is_enough(*found) else None


def mostly_within(start: int, end: int, found: list[tuple[int, ...]]) -> bool:
    """Whether one of the passages found has more than half of a stretch of the same document."""
    return any(2 * (min(end, x[1]) - max(start, x[0])) > end - start for x in found)


def shared_passages(docs: DataFrame, min_words: int = 40, percent: int = 80, every_place: bool = True) -> DataFrame:
    """One row for each passage of a document that an earlier document holds too.

    Without ``every_place``, seeds that many documents hold are linked with a few of
    them only, which is faster and can miss changed copies.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    # each changed word takes part in SEED_WORDS seeds
    fewest = min(LONG_WORDS - SEED_WORDS + 1, max(2, min_words + 1 - SEED_WORDS * (min_words * (100 - percent) // 100 + 1)))

    n_bytes = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + n_bytes // PART_BYTES

    def found_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = TextBatch(part.column("text"))
                words, owners = texts.word_hashes(lower=True), texts.words[2]
                short = windows(words, owners, SEED_WORDS)
                long = [x[:0] for x in short] if every_place else long_runs(words, owners, max(1, min_words - LONG_WORDS + 1))
                found = np.concatenate([short[0] & ~np.uint64(1), long[0] | np.uint64(1)])
                first = np.concatenate([short[1], long[1]])
                owner = owners[first]
                in_part = (found & np.uint64((1 << HASH_BITS) - 1)).astype(np.int64)
                yield ((found >> np.uint64(HASH_BITS)) % np.uint64(parts)).astype(np.int64), in_part, part.column("doc_id").to_numpy()[owner], first - np.searchsorted(owners, owner)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = TextBatch(part.column("text"))
                words = (texts.word_hashes(lower=True) >> np.uint64(48)).astype(np.uint16)
                ends = np.cumsum(texts.word_counts)
                packed = [words[end - n:end].tobytes() for end, n in zip(ends, texts.word_counts, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(packed, pa.binary())], names=["doc_id", "words"])

    packed_row = "part long, c0 binary, c1 binary, c2 binary"
    pairs = stored(docs.mapInArrow(lambda batches: blocks(found_seeds(batches)), packed_row)
                   .repartition("part").sortWithinPartitions("part")
                   .mapInArrow(lambda batches: blocks(found for x in parts_of(batches) for found in linked_places(*x, parts, every_place)), f"{packed_row}, c3 binary")
                   .repartition("part").sortWithinPartitions("part")
                   .mapInArrow(lambda batches: (spaced(*x, fewest) for x in parts_of(batches)), "doc_id long, source_id long, seeds array<long>"),
                   "seed-pairs", free_shuffles=True)
    involved = pairs.select(F.explode(F.array("doc_id", "source_id")).alias("doc_id")).distinct()
    words = stored(docs.mapInArrow(code, "doc_id long, words binary").join(involved, "doc_id", "left_semi"), "word-codes", free_shuffles=True)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in _PASSAGE.split(", ")]
        for batch in batches:
            rows, known, similar = [], {}, {}  # copies of a document share their passages with a source
            for i in range(batch.num_rows):
                own, source = (np.frombuffer(batch.column(c)[i].as_buffer(), np.uint16) for c in ("words", "source_words"))
                seeds = batch.column("seeds")[i].values.to_numpy()
                key = hash(own.tobytes()), hash(source.tobytes()), hash(seeds.tobytes()), len(own), len(source), len(seeds)
                if key not in known:
                    places = np.stack([seeds >> 32, seeds & 0xFFFFFFFF], axis=1)
                    found = [passage(chain, source, own, min_words, percent, similar) for chain in chains(places)]
                    known[key] = [x for x in found if x]
                    # where a few words come again and again, their many seeds can lead the best chains past a passage
                    for chain in straight_chains(places) if every_place else ():
                        if not mostly_within(int(chain[0, 1]), int(chain[-1, 1]) + SEED_WORDS, known[key]):
                            x = passage(chain, source, own, min_words, percent, similar)
                            known[key] += [x] if x and not mostly_within(x[0], x[1], known[key]) else []
                doc, source_doc = batch.column("doc_id")[i].as_py(), batch.column("source_id")[i].as_py()
                rows += [(doc, start, end, source_doc, source_start, source_end, same) for start, end, source_start, source_end, same in known[key]]
            table = np.array(rows, dtype=np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in table.T], names=names)

    return (pairs.join(words, "doc_id").join(words.select(F.col("doc_id").alias("source_id"), F.col("words").alias("source_words")), "source_id")
            .select("doc_id", "source_id", "seeds", "words", "source_words").mapInArrow(passages, _PASSAGE))
