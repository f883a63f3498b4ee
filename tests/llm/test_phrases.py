"""Phrase mining against a plain count of every phrase; all texts are made up for the tests."""

import collections
import random
import re

import pytest

from txnflow.llm.phrase_mining import mine_phrases


def _plain(rows, min_count, per_language=2000):
    """Count every phrase by itself and rank the frequent ones."""
    f, total = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: n for p, n in f.items() if len(p) > 2 and n >= min_count}
    inside = {(p[0], *p[i:j]) for p, n in frequent.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n >= f[(p[0], *p[i:j])]}
    ranked = collections.defaultdict(list)
    for p, a in frequent.items():
        if p not in inside:
            lang, words = p[0], p[1:]
            cuts = [(1000 * a * total[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for lang, found in ranked.items()
            for i, (score, a, p, left, right) in enumerate(sorted(found)[:per_language])}


def _random_texts(n):
    rng = random.Random(5)
    words = ["new", "York", "city", "é", "zebra", "the", "of", "a", "<b>", "x" * 300, "\xa0", "en", "de"]
    return ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", "\n", ". "]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("min_count,per_language", [(3, 2000), (20, 15)])
def test_phrases_equal_a_plain_count(spark, min_count, per_language):
    texts = [None, "", " ", ".,;", "a", "new york city " * 400, "the the the the the the the", "one two three four five six seven. " * 30, *_random_texts(300)]
    rows = [(text, [None, "en", "de", "", "und"][i % 5]) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, words string")
    got = mine_phrases(docs.repartition(5), min_count, per_language).collect()
    assert {tuple(r) for r in got} == _plain(rows, min_count, per_language) and len(got) == len({tuple(r) for r in got})


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert mine_phrases(empty).collect() == []
    assert mine_phrases(spark.createDataFrame([(None, None), ("a b", None)], "text string, lang string"), 2).collect() == []
