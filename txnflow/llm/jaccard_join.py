"""Groups of near-identical documents: an exact similarity join on word n-grams.

Two documents are linked when the Jaccard similarity of their n-gram sets
reaches a threshold; the result gives every document its component.  Only A-Z
are folded.  A text of fewer words than an n-gram has its whole word sequence
as its only element; a text without words has an empty set and no links.

Candidates come from PartEnum signatures.  Sets are banded by size so that
linked sets lie in the same band or in neighbouring ones.  In a band, linked
sets differ in at most ``k`` elements.  The domain of elements is partitioned,
and a signature is the content of a subset of the partitions: with ``k + s``
partitions at least ``s`` have no difference, so linked sets share the signature
of a subset of that size.  Small sets enumerate all subsets of three
partitions.  Large ones use single partitions, and each set leaves out its
emptiest ones, which is safe as long as as many partitions were added.

Equal sets are one node, so copies never meet.  Groups that share a signature
are not expanded into pairs either:

1. Every set is compared with the smallest set of the group that it shares most
   signatures with.  This links nearly all near copies.
2. Where a signature still spans several components, its sets are joined by
   their rarest elements.  Elements that no other of these sets holds count as
   the rarest, so copies with many changes of their own drop out.
   Each is compared with the one of its partners that has the fewest changes.
3. What is left are sets that differ from that partner in too many elements but
   may be linked with another set around it.  Two such sets have much of their
   differences from the partner in common, so they are joined by the rarest
   elements of these differences, and only the pairs found so are compared.

Sets and their elements are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnflow.llm.components import connected_components
from txnflow.llm.stored import stored
from txnflow.llm.text_arrays import TextBatch, mix, slices, windows
from txnflow.session import ship_package

# Up to this many differences, signatures are subsets of three partitions.
SUBSETS_UP_TO = 3


def ngram_sets(texts: TextBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every text, sorted within each text, and where each text's begin."""
    hashes, owner = texts.word_hashes(lower=True), texts.words[2]
    grams, first = windows(hashes, owner, size)
    short = (texts.word_counts > 0) & (texts.word_counts < size)
    if short.any():
        starts = np.searchsorted(owner, np.flatnonzero(short))
        whole = np.array([_sequence(hashes[s:s + n]) for s, n in zip(starts, texts.word_counts[short], strict=True)], np.uint64)
        grams = np.concatenate([grams, whole])
        first = np.concatenate([first, starts])
    text = owner[first] if len(first) else np.zeros(0, np.int64)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    grams, text = grams[new], text[new]
    return grams, np.searchsorted(text, np.arange(texts.rows + 1))


def _sequence(hashes: np.ndarray) -> int:
    value = len(hashes)
    for h in hashes:
        value = (value * 0x100000001B3 ^ int(h)) % 2**64
    return value


def _sums(values: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """Sum of the values of each group, modulo 2**64."""
    out = np.zeros(count, dtype=np.uint64)
    np.add.at(out, groups, values)
    return out


def set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each set; 0 for the empty set."""
    sizes = np.diff(bounds)
    total = _sums(mix(grams ^ np.uint64(0x51ED270B)), np.repeat(np.arange(len(sizes)), sizes), len(sizes))
    return np.where(sizes > 0, mix(total + sizes.astype(np.uint64)) | np.uint64(1), np.uint64(0)).view(np.int64)


class Bands:
    """Size bands and the most differences that linked sets of a band can have."""

    def __init__(self, percent: int):
        self.percent = percent
        self.ends = [0]

    def of(self, sizes: np.ndarray) -> np.ndarray:
        """The band of each size; the last size of a band is the largest that its first can be linked with."""
        most = int(sizes.max(initial=1))
        while self.ends[-1] < most:
            self.ends.append((self.ends[-1] + 1) * 100 // self.percent)
        return np.searchsorted(self.ends, sizes)

    def differences(self, bands: np.ndarray) -> np.ndarray:
        while len(self.ends) <= bands.max(initial=0):
            self.ends.append((self.ends[-1] + 1) * 100 // self.percent)
        return 2 * np.array(self.ends)[bands] * (100 - self.percent) // (100 + self.percent)


def signatures(grams: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set and the number of the set that each belongs to."""
    sizes = np.diff(bounds)
    found, owners = [], []
    own = bands.of(sizes)
    spread, content = mix(grams ^ np.uint64(0xA24BAED4)), mix(grams ^ np.uint64(0x9FB21C65))
    for step in (0, 1):  # as the larger set of a pair in the own band, as the smaller one in the next
        band = own + step
        k = bands.differences(band)
        small = k <= SUBSETS_UP_TO
        parts = np.where(small, k + 3, k + 1 + (k + 1) // 4)
        parts[sizes == 0] = 0
        base = np.concatenate([[0], np.cumsum(parts)])
        each = np.repeat(np.arange(len(sizes)), sizes)
        place = base[each] + (spread % parts[each].astype(np.uint64)).astype(np.int64)
        sums = _sums(content, place, base[-1])
        held = np.bincount(place, minlength=base[-1])
        owner = np.repeat(np.arange(len(sizes)), parts)
        part = np.arange(base[-1]) - base[owner]
        value = mix(sums + mix((band[owner] << 32 | part).astype(np.uint64)))
        # single partitions: the fullest k + 1 of each set
        large = np.flatnonzero(~small[owner])
        order = large[np.lexsort((value[large], -held[large], owner[large]))]
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        kept = order[rank <= k[owner[order]]]
        found.append(value[kept])
        owners.append(owner[kept])
        for differences in range(SUBSETS_UP_TO + 1):
            sets = np.flatnonzero(small & (k == differences) & (sizes > 0))
            for subset in combinations(range(differences + 3), 3):
                a, b, c = (value[base[sets] + i] for i in subset)
                found.append(mix(a + mix(b + mix(c))))
                owners.append(sets)
    return np.concatenate(found), np.concatenate(owners)


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            yield part, *ngram_sets(TextBatch(part.column("text")), size)


def _members(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, the size of its set and the set's key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, grams, bounds in _sets(batches, size):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_keys(grams, bounds))], names=["doc_id", "n", "key"])

    return docs.mapInArrow(run, "doc_id long, n long, key long")


def _signature_rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for _, grams, bounds in _sets(batches, size):
            keys = set_keys(grams, bounds)
            first = np.unique(keys, return_index=True)[1]  # equal sets of a slice speak once
            once = np.zeros(len(keys), dtype=bool)
            once[first] = True
            found, owner = signatures(grams, bounds, bands)
            sent = once[owner]
            yield pa.RecordBatch.from_arrays([pa.array(found[sent].view(np.int64)), pa.array(keys[owner[sent]])], names=["signature", "key"])

    return docs.mapInArrow(run, "signature long, key long")


def _codes(docs: DataFrame, size: int) -> DataFrame:
    """The sorted element codes of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, grams, bounds in _sets(batches, size):
            packed = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(packed, pa.binary())], names=["key", "codes"])

    return docs.mapInArrow(run, "key long, codes binary")


def _tokens(sets: DataFrame, percent: int) -> DataFrame:
    """``key`` and ``token`` of the elements that a set must share one of with any set that it is linked with.

    ``alone`` counts the set's elements that no other of ``sets`` holds.
    Elements are ordered by how many of ``sets`` hold them, the rarest first.  Linked sets of known sizes share so many elements that
    the first few of each include a common one, so a set gives these few for
    every band of sizes that a partner can have.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, codes in zip(batch.column("key").to_pylist(), batch.column("codes").to_pylist(), strict=True):
                codes = np.frombuffer(codes, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), key)), pa.array(codes)], names=["key", "code"])

    def give(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, n, alone, codes in zip(*(batch.column(c).to_pylist() for c in ("key", "n", "alone")), batch.column("rarest"), strict=True):
                codes, out = codes.values.to_numpy(), []
                for size in range(-(-n * percent // 100), n * 100 // percent + 1):
                    own, other = _size_band(n), _size_band(size)
                    if out and other == out[-1][0]:
                        continue
                    common = -(-percent * (n + max(_band_start(other), -(-n * percent // 100))) // (100 + percent))
                    first = codes[:max(0, n - common + 1 - alone)].astype(np.uint64)
                    low, high = sorted((own, other))
                    out.append((other, mix(first + mix(np.array([low << 32 | high], np.uint64)))))
                tokens = np.concatenate([x for _, x in out]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(tokens), x)) for x in (key, alone)] + [pa.array(tokens)],
                                                 names=["key", "alone", "token"])

    elements = sets.mapInArrow(split, "key long, code long")  # quicker to split again than to store
    held = elements.groupBy("code").agg(F.count("*").alias("held")).where("held > 1")
    rarest = F.sort_array(F.collect_list(F.when(F.col("held").isNotNull(), F.struct("held", "code"))))
    shared = (elements.join(held, "code", "left").groupBy("key").agg(F.count("*").alias("n"), rarest.alias("shared"))
              .select("key", "n", (F.col("n") - F.size("shared")).alias("alone"), F.col("shared.code").alias("shared")))
    # no partner needs more of them than the smallest one that can be linked
    least = F.ceil(F.col("n") * percent / 100)
    needed = F.col("n") - F.ceil(percent * (F.col("n") + least) / (100 + percent)) + 1 - F.col("alone")
    shared = shared.select("key", "n", "alone", F.slice("shared", F.lit(1), F.greatest(needed, F.lit(0)).cast("int")).alias("rarest"))
    return shared.mapInArrow(give, "key long, alone long, token long")


def _size_band(size: int) -> int:
    """Bands of sizes, at least 32 to each doubling."""
    shift = max(0, size.bit_length() - 6)
    return shift << 8 | size >> shift


def _band_start(band: int) -> int:
    return (band & 255) << (band >> 8)


def _with_codes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` and their other columns with the element codes of both sets, ``first`` and ``second``."""
    return (pairs.join(sets.select(F.col("key").alias("a"), F.col("codes").alias("first")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("codes").alias("second")), "b").select(*pairs.columns, "first", "second"))


def _codes_of_rows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for x, y in zip(batch.column("first"), batch.column("second"), strict=True):
        yield np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in _codes_of_rows(batch):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return _with_codes(pairs, sets).mapInArrow(run, "a long, b long")


def _pairs_around(around: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets ``b`` around the same set ``a`` that may be linked, are in different components, and of which one isn't linked with ``a``.

    With D the elements in which a set of n elements differs from ``a``, its
    ``excess`` is (100 + percent) D - (100 - percent) n.  Two sets are linked
    when their differences share at least the sum of their excesses over
    2 (100 + percent) elements.  No excess is below that of ``a`` itself, whose
    negative is ``reach``, and the sets linked with ``a`` are those whose excess
    is at most ``reach``.  So each set knows how many elements it must share with
    a partner, and gives only as many of its rarest as must include a common one:
    ``wide`` ones for any partner, ``narrow`` ones for partners not linked with ``a``.
    The first element that two sets share leaves both only so many more to share.
    Elements that a single component holds cannot be shared by such a pair and are left out.
    """

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, component, (x, y) in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "component")), _codes_of_rows(batch), strict=True):
                codes = np.setxor1d(x, y).view(np.int64)
                excess, reach = (100 + percent) * len(codes) - (100 - percent) * len(y), (100 - percent) * len(x)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), v)) for v in (a, b, component, excess, reach)] + [pa.array(codes)],
                                                 names=["a", "b", "component", "excess", "reach", "code"])

    several = F.min("component") != F.max("component")
    mixed = around.groupBy("a").agg(several.alias("several")).where("several").select("a")
    found = stored(_with_codes(around.join(mixed, "a"), sets)
                   .mapInArrow(differences, "a long, b long, component long, excess long, reach long, code long"), "differences")
    held = found.groupBy("a", "code").agg(F.count("*").alias("held"), several.alias("several")).where("several").drop("several")
    step = 2 * (100 + percent)
    given = (found.join(held, ["a", "code"]).groupBy("a", "b", "component", "excess", "reach").agg(F.sort_array(F.collect_list(F.struct("held", "code"))).alias("codes"))
             .withColumn("wide", F.expr(f"if(excess > reach, size(codes) - ceil((excess - reach) / {step}), -1)"))
             .withColumn("narrow", F.expr(f"size(codes) - ceil((excess + reach + 1) / {step})"))
             .select("*", F.size("codes").alias("n"), F.posexplode("codes.code").alias("at", "code")).where("at <= wide or at <= narrow")
             .select("a", "b", "component", "code", "excess", (F.col("n") - F.col("at")).alias("left"), F.expr("at <= wide").alias("wide"), F.expr("at <= narrow").alias("narrow")))
    given = stored(given, "difference-tokens")
    return (given.where("wide").alias("x").join(given.where("narrow").alias("y"), ["a", "code"])
            .where(f"x.component <> y.component and {step} * least(x.left, y.left) >= x.excess + y.excess")
            .select(F.least("x.b", "y.b").alias("a"), F.greatest("x.b", "y.b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``size`` is the number of words of an n-gram; documents are linked when
    their sets share at least ``percent`` per cent of their union.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    members = stored(_members(docs, size), "sets")

    group = Window.partitionBy("signature").orderBy("key")
    shared = stored(_signature_rows(docs, size, percent)
                    .withColumn("hub", F.first("key").over(group)).withColumn("previous", F.lag("key").over(group))
                    .where("key <> hub and key <> previous").select("signature", "hub", "key"), "shared-signatures")
    involved = shared.select("key").union(shared.select("hub")).distinct()
    speakers = members.join(involved, "key").groupBy("key").agg(F.min("doc_id").alias("doc_id"))
    sets = stored(_codes(docs.join(speakers, "doc_id").select("key", "text"), size), "set-codes")

    closest = (shared.groupBy("key", "hub").count().groupBy("key").agg(F.max_by("hub", F.struct("count", "hub")).alias("a"))
               .select("a", F.col("key").alias("b")))
    links = stored(_linked(closest, sets, percent), "near-links")
    component = stored(connected_components(links), "near-components")

    def labelled(df: DataFrame, column: str, name: str) -> DataFrame:
        return (df.join(component.select(F.col("node").alias(column), F.col("component").alias(name)), column, "left")
                .withColumn(name, F.coalesce(name, column)))

    spread = labelled(labelled(shared, "hub", "hub_component"), "key", "key_component")
    open_signatures = spread.where("hub_component <> key_component").select("signature").distinct()
    unsettled = shared.join(open_signatures, "signature").select(F.explode(F.array("hub", "key")).alias("key")).distinct()
    tokens = stored(_tokens(sets.join(unsettled, "key"), percent), "tokens")

    central = tokens.groupBy("token").agg(F.min_by("key", F.struct("alone", "key")).alias("a"))
    central = stored(tokens.join(central, "token").where("a <> key").select("token", "a", F.col("key").alias("b")), "central-pairs")
    links = stored(_linked(central.select("a", "b").distinct(), sets, percent), "central-links")
    component = stored(connected_components(links.union(component)), "near-components")

    spread = labelled(labelled(central, "a", "a_component"), "b", "b_component")
    open_tokens = spread.where("a_component <> b_component").select("token").distinct()
    around = stored(labelled(central.join(open_tokens, "token").select("a", "b").distinct(), "b", "component"), "around")
    links = stored(_linked(_pairs_around(around, sets, percent), sets, percent), "late-links")
    component = stored(connected_components(links.union(component)), "near-components")

    keyed = labelled(members, "key", "component")
    smallest = keyed.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (keyed.join(smallest, "component", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
