"""Training-data operators against brute force, round trips and planted cases.

All texts here are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from txnflow.llm import fuzzy_passages
from txnflow.llm.bpe_codec import Vocabulary, encode_and_decode
from txnflow.llm.components import connected_components
from txnflow.llm.fuzzy_passages import blocks, order_by, parts_of, passage, shared_passages
from txnflow.llm.jaccard_join import near_duplicate_groups
from txnflow.llm.line_dedup import drop_shared_lines
from txnflow.llm.page_text import extract_main_text, main_text
from txnflow.llm.personal_data import KINDS, find_personal_data, spans_text
from txnflow.llm.quality_cascade import keep_good_documents, quality_report
from txnflow.llm.source_mixing import fit_budget, mix_sources, plan_mix, word_sizes
from txnflow.llm.suffix_dedup import SortedRuns, drop_repeated_bytes, repeated_places
from txnflow.llm.vector_search import best_matches, nearest_neighbours

ODD_TEXTS = [None, "", " ", "\n", "\n\n \t", "a", "a b", "😀 é", "x" * 5000, "a b c " * 3000, "a b", "a b"]


def _documents(spark, texts, sources=("s",)):
    rows = [(i, text, sources[i % len(sources)], "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string")


def _random_texts(seed, n, words=("a", "b", "Cd", "é", "1.2.3.4", "\n", "  ", "x@y.z", "+1 23 456 7890", "4111 1111 1111 1111", "***")):
    rng = random.Random(seed)
    return ["".join(rng.choice(words) + rng.choice(["", " ", " "]) for _ in range(rng.randint(0, 90))) for _ in range(n)]


FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _fixed_spans(text):
    out = []
    for kind, pattern in FORMATS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub(r"\D", "", m[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def test_personal_data_of_fixed_formats(spark):
    texts = ODD_TEXTS + _random_texts(1, 150)
    found = find_personal_data(_documents(spark, texts)).select("doc_id", spans_text("base").alias("base")).collect()
    assert {r.doc_id: r.base for r in found} == {i: _fixed_spans(text) for i, text in enumerate(texts)}


def test_personal_data_learned_from_contexts(spark):
    texts = [f"Please ring line +1 555 010 {i:04d} today" for i in range(60)] + ["Please ring line 555-0199-77 today", "It weighs 555-0199-78 units"]
    found = {r.doc_id: r for r in find_personal_data(_documents(spark, texts)).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found[60].spans] == [(KINDS.index("phone"), 17, 28)]
    assert found[60].base == [] and found[61].spans == []


def test_shared_lines(spark):
    texts = ODD_TEXTS + [f"  Menu \nunique {i}\nMENU\t\nend {i % 9}" for i in range(40)]
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = collections.Counter(k for text in texts for k in {key(line) for line in (text or "").split("\n")})
    got = {r.doc_id: r for r in drop_shared_lines(_documents(spark, texts), min_documents=10).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or held[key(line)] < 10]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped, got[i].key) == ("\n".join(kept), len(lines), len(lines) - len(kept), "extra")


def test_quality_measurements(spark):
    texts = ODD_TEXTS + _random_texts(2, 150)
    got = {r.doc_id: r for r in quality_report(_documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {j + k for j in range(len(words) - 2) for k in range(3) if runs[tuple(words[j:j + 3])] > 1}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == expected
        assert got[i].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (got[i].base_failed and got[i].kept)


def test_quality_filter_keeps_clean_text(spark):
    rng = random.Random(3)
    prose = [" ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(120)) for _ in range(30)]
    junk = [text.replace(" ", "$$ ") for text in prose[:10]] + [text.upper() for text in prose[:10]]
    assert {r.doc_id for r in keep_good_documents(_documents(spark, prose + junk)).collect()} == set(range(30))


@pytest.mark.parametrize("every_place", [True, False])
def test_fuzzy_passages(spark, every_place):
    rng = random.Random(7)
    words = lambda n: ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]
    passages = [words(80) for _ in range(10)]
    changed = lambda p: [w for word in p for w in ([word] if rng.random() > 0.05 else words(1))]
    texts = [" ".join(words(30) + p + words(50)) for p in passages]
    texts += [" ".join(words(rng.randint(0, 60)) + changed(passages[i % 10]) + words(20)) for i in range(50)]
    texts += [" ".join(words(150)) for _ in range(40)] + ODD_TEXTS[:8]
    found = shared_passages(_documents(spark, texts), every_place=every_place).collect()
    assert {r.doc_id for r in found} == set(range(10, 60))
    assert all(r.source_id % 10 == r.doc_id % 10 and r.end - r.start >= 40 for r in found)


def _new_words(rng, n):
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(6)) for _ in range(n)]


@pytest.mark.parametrize("every_place", [True, False])
def test_passage_whose_parts_stand_in_earlier_documents(spark, every_place):
    rng = random.Random(11)
    passage = _new_words(rng, 60)
    parts = [passage[:30], passage[30:]] * 20 + [passage, passage] + [passage[:30], passage[30:]] * 20 + [passage]
    texts = [" ".join(_new_words(rng, 20) + part + _new_words(rng, 20)) for part in parts]
    found = {(r.doc_id, r.source_id, r.start, r.end) for r in shared_passages(_documents(spark, texts), every_place=every_place).collect()}
    assert {x[0] for x in found} == {41, 82} and (41, 40, 20, 80) in found and found & {(82, 40, 20, 80), (82, 41, 20, 80)}


@pytest.mark.parametrize("every_place", [True, False])
def test_short_passages_with_a_fifth_of_their_words_changed(spark, every_place):
    rng = random.Random(12)
    texts, expected = [], set()
    for i in range(300):
        passage = _new_words(rng, 40 + 5 * (i % 5))
        copy = list(passage)
        for at in rng.sample(range(len(copy)), len(copy) // (5 if i % 10 < 8 else 4)):
            copy[at] = _new_words(rng, 1)[0]
        a, b = (_new_words(rng, 30) + x + _new_words(rng, 30) for x in (passage, copy))
        texts += [" ".join(a), " ".join(b)]
        equal = np.array([x == y for x, y in zip(a, b, strict=True)])
        if any(5 * equal[j:j + n].sum() >= 4 * n for n in range(40, 61) for j in range(len(a) - n + 1)):
            expected.add((2 * i + 1, 2 * i))
    assert {(r.doc_id, r.source_id) for r in shared_passages(_documents(spark, texts), every_place=every_place).collect()} == expected


@pytest.mark.parametrize("every_place", [True, False])
def test_passage_of_the_only_two_documents(spark, every_place):
    passage = _new_words(random.Random(18), 50)
    found = shared_passages(_documents(spark, [" ".join(passage)] * 2), every_place=every_place).collect()
    assert [tuple(r) for r in found] == [(1, 0, 50, 0, 0, 50, 50)]


def test_changed_copy_of_a_passage_whose_words_stand_in_many_documents(spark):
    rng = random.Random(16)
    passage = _new_words(rng, 60)
    copy = [_new_words(rng, 1)[0] if i % 8 == 7 else word for i, word in enumerate(passage)]
    pieces = [passage[i:i + 7] for i in range(0, 60, 3)]
    parts = [*pieces, passage, *pieces * 20, copy, *pieces]
    texts = [" ".join(_new_words(rng, 20) + part + _new_words(rng, 20)) for part in parts]
    found = shared_passages(_documents(spark, texts)).collect()
    assert [(r.doc_id, r.source_id, r.start, r.source_start) for r in found] == [(21 + 20 * 20, 20, 20, 20)]
    assert found[0].n_same == 53 and 59 <= found[0].end - found[0].start <= 60


def test_all_links_of_a_seed():
    rng = np.random.default_rng(17)
    seed, doc, place = (x.astype(np.int64) for x in np.unique(rng.integers(0, (9, 20, 30), (800, 3)), axis=0).T)
    got = [row for found in fuzzy_passages.all_links(seed, doc, place) for row in zip(*(x.tolist() for x in found), strict=True)]
    rows = list(zip(seed.tolist(), doc.tolist(), place.tolist(), strict=True))
    assert sorted(got) == sorted((d, e, q << 32 | p << 1) for s, d, p in rows for t, e, q in rows if s == t and e < d)


def test_repeated_lines_with_equal_surroundings_are_compared_once(monkeypatch):
    rng = np.random.default_rng(14)
    words = lambda n: rng.integers(0, 2**16, n).astype(np.uint16)
    line, compared, known = words(20), [], {}
    source, own = np.concatenate([words(50), line, words(50)]), np.tile(np.concatenate([line, words(10)]), 200)
    longest_part = fuzzy_passages.longest_part
    monkeypatch.setattr(fuzzy_passages, "longest_part", lambda *x: compared.append(1) or longest_part(*x))
    for at in range(0, len(own), 30):
        chain = np.array([[50 + i, at + i] for i in (0, 8, 16)])
        assert passage(chain, source, own, 40, 80, known) is None
        assert passage(chain, source, own, 20, 80, known) == (at, at + 20, 50, 70, 20)
    assert len(compared) < 10


def test_rows_are_ordered_by_all_columns():
    rng = np.random.default_rng(15)
    for tops in ((5, 9, 7), (2**40, 2**20, 3), (2**62, 9, 2**62), (9, 2**62, 4)):
        columns = [rng.integers(-top, top, 3000) for top in tops]
        order = order_by(*columns)
        assert list(zip(*(x[order].tolist() for x in columns), strict=True)) == sorted(zip(*(x.tolist() for x in columns), strict=True))
    assert len(order_by(*[np.zeros(0, np.int64)] * 2)) == 0


def test_packed_seeds_take_little_room():
    rng = np.random.default_rng(13)
    rows = rng.integers(0, 16, 200_000), rng.integers(0, 2**40, 200_000), np.repeat(np.arange(400) * 7 + 10**12, 500), np.tile(np.arange(500), 400)
    packed = pa.Table.from_batches(blocks(iter([[x[:90_000] for x in rows], [x[90_000:] for x in rows]]))).sort_by("part")
    size = sum(len(pa.compress(x.as_py(), "lz4", asbytes=True)) for column in packed.columns[1:] for x in column)
    assert size < 8 * 200_000
    for part, columns in enumerate(parts_of(packed.to_batches())):
        assert all((x == y[rows[0] == part]).all() for x, y in zip(columns, rows[1:], strict=True))


@pytest.mark.parametrize("length", [40, 200])
def test_repeated_bytes(spark, length):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["abcdefghijkl", "xyz", "é", "\n", "q" * 15, "lorem ipsum "]) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    data = [(text or "").encode() for text in texts + ODD_TEXTS]
    starts = collections.Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in drop_repeated_bytes(_documents(spark, texts + ODD_TEXTS), length).collect()}
    for i, d in enumerate(data):
        gone = [False] * len(d)
        for j in range(len(d) - length + 1):
            if starts[d[j:j + length]] > 1:
                gone[j:j + length] = [True] * length
        kept = bytes(x for x, g in zip(d, gone, strict=True) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        assert (bytes(got[i].kept), got[i].n_removed, got[i].n_spans) == (kept, len(d) - len(kept), runs)


def test_sorted_runs_merge_from_disk(monkeypatch):
    monkeypatch.setattr("txnflow.llm.suffix_dedup.RUN_TUPLES", 50)
    queue, rng, all_keys = SortedRuns(), np.random.default_rng(1), []
    for _ in range(6):
        run = np.zeros(50, dtype=[("first", "<u8"), ("second", "<u8"), ("at", "<i8")])
        run["first"], run["second"] = rng.integers(0, 9, 50), rng.integers(0, 9, 50)
        all_keys += list(zip(run["first"], run["second"], strict=True))
        queue.push(run)
    blocks = [[(a, b) for a, b, _ in block.tolist()] for block in queue.blocks()]
    assert list(itertools.chain(*blocks)) == sorted(all_keys)
    assert all(x[-1] < y[0] for x, y in itertools.pairwise(b for b in blocks if b))


def test_repeated_places_agree_with_counting(monkeypatch):
    rng = random.Random(1)
    for run_tuples in (1 << 22, 50, 7):  # in memory, a few runs on disk, many
        monkeypatch.setattr("txnflow.llm.suffix_dedup.RUN_TUPLES", run_tuples)
        for length in (8, 9, 20, 33):
            base = bytes(rng.choice(b"ab\xff\x00") for _ in range(60))
            pieces = [base[i:i + rng.randint(max(1, length - 5), 55)] + bytes(rng.choices(b"ab", k=rng.randint(0, 20)))
                      for i in rng.choices(range(30), k=5)]
            ends = np.cumsum([len(piece) for piece in pieces])
            strings = {int(end) - len(piece) + i: piece[i:i + length]
                       for piece, end in zip(pieces, ends, strict=True) for i in range(len(piece) - length + 1)}
            counts = collections.Counter(strings.values())
            got = repeated_places(np.frombuffer(b"".join(pieces), np.uint8), ends, length)
            assert set(np.flatnonzero(got).tolist()) == {at for at, string in strings.items() if counts[string] > 1}


def test_budget_fits_exactly_where_a_subset_does():
    rng = random.Random(5)
    for _ in range(60):
        counts = {size: rng.randint(1, 4) for size in rng.sample(range(1, 40), rng.randint(1, 6))}
        sums = {sum(s * n for s, n in zip(counts, take, strict=True)) for take in itertools.product(*[range(n + 1) for n in counts.values()])}
        budget = rng.randint(0, max(sums))
        taken = fit_budget(counts, budget)
        assert all(0 <= taken[s] <= n for s, n in counts.items())
        assert abs(sum(s * n for s, n in taken.items()) - budget) == min(abs(x - budget) for x in sums)


def test_budget_without_a_fit():
    assert fit_budget({90: 1}, 10) == {90: 0} and fit_budget({90: 0}, 10) == {90: 0} and fit_budget({3: 2}, 50) == {3: 2}


def test_mix_meets_targets(spark):
    texts = [" ".join("w" * (1 + i % 5) for _ in range(i % 37)) for i in range(600)] + ODD_TEXTS
    docs = _documents(spark, texts, sources=("a", "a", "a", "b", "c", None))
    plan = plan_mix(word_sizes(docs)).collect()
    assert len(plan) == len(texts) and max(r.copies for r in plan) <= 3
    total = sum(r["size"] for r in plan)
    targets = {r.source: (r.target, r.source_size) for r in plan}
    assert sum(t for t, _ in targets.values()) == pytest.approx(total) and all(t <= 3 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        assert abs(sum(r["size"] * r.copies for r in plan if r.source == source) - target) <= (50 if source == "b" else 1)  # b has one very long text
    assert mix_sources(docs).count() == sum(r.copies for r in plan) and mix_sources(docs).columns == docs.columns


def _brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()).split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    smallest = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and smallest[a] != smallest[b]:
            low, high = sorted((smallest[a], smallest[b]))
            smallest = [low if x == high else x for x in smallest]
    return {i: (len(s), smallest[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_groups(spark, size, percent):
    rng = random.Random(size)
    texts = list(ODD_TEXTS)
    for length in (1, 2, 12, 45, 130, 400):
        base = [f"{rng.choice('abcdefgh')}{rng.randint(0, 900)}" for _ in range(length)]
        for _ in range(22):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                copy[rng.randrange(length)] = f"New{rng.randint(0, 10**6)}"
            texts.append(" ".join(copy))
    got = near_duplicate_groups(_documents(spark, texts), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _brute_groups(texts, size, percent)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(300, 400)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(300, 400)}


def test_codec_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = ODD_TEXTS + ["▁ a▁▁b", "   x  ", "\x00\r\n", "日本語 テスト"] + ["".join(rng.choice("aeinorst  ▁\nhéABC.,-_=0123ßü日本") for _ in range(rng.randint(1, 80))) for _ in range(400)]
    for r in encode_and_decode(_documents(spark, texts), path).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.ids, r.decoded, r.key) == (ids, library.decode(ids), "extra")


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.standard_normal((900, 16)), rng.standard_normal((30, 16)).repeat(50, axis=0) + 0.1 * rng.standard_normal((1500, 16)), np.ones((100, 16))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [1.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist() + odd)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=10).toPandas()
    exact, ids = vectors.astype(np.float32).astype(float), np.arange(len(vectors))
    expected = best_matches(exact[::20], ids[::20], exact, ids, 10)
    hits = len(set(zip(found.query_id, found.vec_id, strict=True)) & set(zip(expected.query_id, expected.vec_id, strict=True)))
    assert hits >= 0.9 * len(expected) and found["rank"].between(1, 10).all() and (found.query_id != found.vec_id).all()


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><a href="/a">Home</a></nav><script>var t="</p>";</script><div class="cookie-notice">We use cookies, yes.</div>
<%s><h1>A&amp;B</h1><p><b>First, of   all.<br><p>Second <a href=x>part</a>ly, here.</p><form>Mail<input></form><aside>See also</aside></%s>
<section id="comments"><p>Nice, very nice, really nice, thanks, bye.</p></section><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "div", "main"])
def test_main_text_of_a_page(tag):
    assert main_text(PAGE % (tag, tag)) == "A&B First, of all. Second partly, here."


def test_main_text_keeps_short_parts_beside_the_longest():
    long = "A long part, with commas, and words. " * 12
    page = (f"<body><div><h2>Title</h2><section><p>{long}</p><p>{long}</p></section><blockquote>A quote.</blockquote><pre>x = 1</pre>"
            "<section><p>The end.</p></section><div><a href=a>More</a> <a href=b>pages</a></div><div class=share>Share it</div></div></body>")
    assert main_text(page) == f"Title {long}{long}A quote. x = 1 The end."


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "<p>", "plain", "<b>a < b</b>", "<!-- open", "<script>x", "<p>" * 3000 + "deep"]
    table = spark.createDataFrame([(i, None, x, 1) for i, x in enumerate(pages)], "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in extract_main_text(table).collect()}
    assert [got[i] for i in range(8)] == ["", "", "", "plain", "a < b", "", "", "deep"]


def test_empty_tables(spark):
    docs = _documents(spark, []).withColumn("n", F.lit(1))
    for result in (find_personal_data(docs), drop_shared_lines(docs), keep_good_documents(docs), quality_report(docs), shared_passages(docs),
                   drop_repeated_bytes(docs), mix_sources(docs), near_duplicate_groups(docs)):
        assert result.count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors, vectors).count() == 0


def test_digests_are_of_utf8_bytes(spark):
    row = _documents(spark, ["é"]).select(F.sha2(F.col("text").cast("binary"), 256).alias("h")).first()
    assert row.h == hashlib.sha256("é".encode()).hexdigest()


def test_text_behind_unwanted_inline_elements_stays():
    page = lambda body: f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Title</h1>{body}</article><div class='ad'>Buy</div></body></html>"
    kept = {
        '<p>He said <span class="share">Share</span> that the story goes on.</p>': "He said that the story goes on.",
        '<p>One <span class="share"><span>a</span> b</span>two.</p><p>three</p>': "One two. three",
        '<p>Open <span class="social">never closed</p><p>next one</p>': "Open next one",
        '<h2 id="related-work">Related work</h2><section id="side-effects"><p>They are few.</p></section>': "Related work They are few.",
        '<p>Text</p><div id="comments-list"><p>First!</p></div><div class="related"><a href="/x">More</a></div>': "Text",
    }
    for body, text in kept.items():
        assert main_text(page(body)) == f"Title {text}"


def test_long_runs_of_spaces():
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for n in range(1, 140):
        assert vocabulary.merge_long("▁" * n) == vocabulary.merge("▁" * n)[0]
    assert "".join(vocabulary.merge_long("▁" * 100_000)) == "▁" * 100_000


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(8).tolist()) for i in range(70)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(vectors, vectors, k=20).groupBy("query_id").count().collect()
    assert len(found) == 70 and {r["count"] for r in found} == {20}


def test_large_sets_just_below_the_limit_stay_apart(spark):
    # 189,473 common elements of two sets of 200,000 are one too few for nine tenths
    common, own = [f"w{i}" for i in range(189_473)], 200_000 - 189_473
    texts = [" ".join(common + [f"{side}{i}" for i in range(own)]) for side in "ab"]
    texts.append(" ".join(common + [f"a{i}" for i in range(own - 1)] + ["c"]))
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(_documents(spark, texts), size=1, percent=90).collect()}
    assert got == {0: 0, 1: 1, 2: 0}
