"""Fill-in-the-middle outputs against a plain version; all texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from txnflow.llm import fill_in_middle
from txnflow.llm.fill_in_middle import joined_texts, output_pieces, restored_pieces, with_digest


def _plain(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _rows():
    rng = random.Random(3)
    texts = [None, "", " ", "\n", "a", "<P>", "x<S>y", "<", "P>", "a<", "😀é<P", "word " * 9000, "x" * 30_000, "日本語" * 5000]
    texts += ["".join(rng.choice(["ab", "C", " ", "é", "\n", "<", "P>", "9"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    return [(i, text) for i, text in enumerate(texts)] + [(None, "no id"), (7, "a second text"), (7, "a second text")]


@pytest.mark.parametrize("piece_units", [7, 10_000])
def test_outputs_and_restored_texts(spark, monkeypatch, piece_units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", piece_units)
    rows = _rows() if piece_units > 7 else [r for r in _rows() if len(r[1] or "") < 9000]
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, form string, row int").repartition(3)
    pieces = output_pieces(docs)
    got = [tuple(r) for r in joined_texts(pieces).collect()]
    assert sorted(got, key=str) == sorted(((i, *_plain(i, text)) for i, text in rows), key=str)
    digests = with_digest(restored_pieces(with_digest(pieces, "output")), "restored").select("doc_id", "output", "restored").collect()
    sha = lambda text: hashlib.sha256((text or "").encode()).hexdigest()
    assert sorted(str((r.doc_id, r.restored)) for r in digests if r.restored) == sorted(str((i, sha(text))) for i, text in rows)
    assert sorted(str((r.doc_id, r.output)) for r in digests if r.output) == sorted(str((i, sha(_plain(i, text)[-1]))) for i, text in rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert joined_texts(output_pieces(docs)).collect() == []
