"""Packed sequences hold every token once and mix sources; all texts are made up for the tests."""

import collections
import os
import random

import numpy as np
from tokenizers import Tokenizer

from txnflow.llm.packing import SLICE, pack_documents

ODD_TEXTS = [None, "", " ", "\n\t", "a", "Éá ́b", "<|endoftext|> x<|startoftext|>y", "it's we'LL 12,5\xa0km ", "x" * 5000, "😀" * 400, "a b c " * 3000, "ΑΣ ΑΣ."]


def _tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark, n):
    rng = random.Random(11)
    texts = ODD_TEXTS + [" ".join(rng.choice(["Some", "words,", "for", "tests.", "\n"]) for _ in range(rng.randint(0, 900))) for _ in range(n)]
    rows = [(i if i != 4 else None, text, [None, "s", "t"][min(i % 7, 2)], "extra", 3) for i, text in enumerate([*texts, "twice", "twice"])]
    rows[-1] = (rows[-2][0], *rows[-1][1:])
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, row string, n int")


def test_every_token_stands_in_one_sequence(spark):
    rows, docs = _documents(spark, 300)
    tokenizer = Tokenizer.from_file(_tokenizer_file())
    expected = sorted((str(row[0]), [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]) for row in rows)
    pieces = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens, r.sequence_id, r.offset)
              for r in pack_documents(docs.repartition(4), _tokenizer_file()).collect()]
    by_document = collections.defaultdict(list)
    for doc_id, start, ids, n, _, _ in pieces:
        by_document[doc_id, n].append((start, ids))
    found = []
    for (doc_id, n), parts in by_document.items():
        ids = [x for _, part in sorted(parts) for x in part]
        found += [(str(doc_id), ids[:n])] * (len(ids) // n)  # one document is given twice
    assert sorted(found) == expected
    sequences = collections.defaultdict(list)
    for _, _, ids, _, sequence, offset in pieces:
        sequences[sequence].append((offset, len(ids)))
    total = sum(len(ids) for _, ids in expected)
    assert sorted(sequences) == list(range(-(-total // 2048)))
    for sequence, parts in sequences.items():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] == min(2048, total - 2048 * sequence)


def test_sources_keep_their_shares_in_every_stretch(spark):
    _, docs = _documents(spark, 600)
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, length = collections.Counter(), 2048
    per_sequence = collections.defaultdict(collections.Counter)
    for r in pack_documents(docs.where("doc_id is not null"), _tokenizer_file(), length).collect():
        sizes[source[r.doc_id]] += len(r.ids) // 4
        per_sequence[r.sequence_id][source[r.doc_id]] += len(r.ids) // 4
    total, sent = sum(sizes.values()), collections.Counter()
    for sequence in sorted(per_sequence)[:-1]:
        sent.update(per_sequence[sequence])
        for name, size in sizes.items():
            assert abs(sent[name] - (sequence + 1) * length * size / total) <= SLICE * len(sizes)


def test_packing_is_the_same_again_and_may_be_empty(spark):
    _, docs = _documents(spark, 40)
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    first, second = (sorted(tuple(r) for r in pack_documents(docs.repartition(n), _tokenizer_file()).collect()) for n in (2, 5))
    assert first == second
    assert pack_documents(docs.limit(0), _tokenizer_file()).collect() == []
