"""Language labels: exact inference against all labellings, and quality on texts held out."""

import random
from itertools import product

import numpy as np

from tests.llm.rows import documents, odd
from tidemark.llm.language import forward_backward, label_languages, train_on

PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "lo"], "cc": ["eau", "ré", "mi", "ou"]}
"""Syllables of three invented languages, some of them shared."""


def sentence(rng, lang, n):
    return " ".join("".join(rng.choice(PARTS[lang]) for _ in range(rng.randrange(2, 4))) for _ in range(n)) + "."


def test_word_probabilities_are_exact():
    rng = np.random.default_rng(1)
    fit, moves, first = rng.random((9, 3)), rng.random((3, 3)), np.array([0, 4, 5])
    got, _, _ = forward_backward(fit, first, moves)
    for a, b in zip(first, [*first[1:], 9]):
        want = np.zeros((b - a, 3))
        for labels in product(range(3), repeat=b - a):
            weight = np.prod(fit[range(a, b), labels]) * np.prod([moves[x, y] for x, y in zip(labels, labels[1:])])
            want[range(b - a), labels] += weight
        assert np.allclose(got[a:b], want / want.sum(axis=1, keepdims=True))


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(8)
    known = [(i, " ".join(sentence(rng, lang, rng.randrange(3, 12)) for _ in range(6)), lang) for i in range(150) for lang in [rng.choice("abc") * 2]]
    rows = spark.createDataFrame([*known, (None, "ka", None), (1, None, "aa")], "doc_id long, text string, lang string")
    model = train_on(rows, docs_per_language=40)
    mixed = [(1000, sentence(rng, "aa", 8)[:-1] + " " + sentence(rng, "bb", 12))]
    fresh = [(i, sentence(rng, "abc"[i % 3] * 2, 15)) for i in range(60)]
    docs = documents(spark, fresh + mixed + [(2000, "12 — €! …")]).unionByName(odd(spark).where("doc_id is null"))
    got = label_languages(docs, model)
    assert got.columns == [*[c for c in docs.columns if c != "score"], "lang_pred", "score", "runs"]
    found = {r.doc_id: r for r in got.collect()}
    assert sum(found[i].lang_pred == "abc"[i % 3] * 2 for i in range(60)) >= 58
    runs = [(r.lang, r.words) for r in found[1000].runs]
    assert found[1000].lang_pred == "bb" and runs[0][0] == "aa" and runs[-1][0] == "bb" and sum(n for _, n in runs) == 20 and abs(runs[0][1] - 8) <= 2
    assert (found[2000].lang_pred, found[2000].score, found[2000].runs) == ("und", 0.0, [])


def test_languages_of_odd_rows(spark):
    docs = odd(spark)
    none = train_on(docs.selectExpr("doc_id", "text", "cast(null as string) lang"))
    rows = label_languages(docs, none).collect()
    assert len(rows) == docs.count() and all(r.lang_pred == "und" and r.score == 0 for r in rows)
    one = train_on(docs.selectExpr("doc_id", "text", "'aa' lang"))
    assert {r.lang_pred for r in label_languages(docs, one).where("text rlike '[a-zA-Z]'").collect()} == {"aa"}
    assert label_languages(docs.limit(0), one).count() == 0
