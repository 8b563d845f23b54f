"""Language-model and toxicity scores: exact counts, and quality on texts held out."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd
from tidemark.llm.lm_score import score_texts
from tidemark.llm.toxicity import score_toxicity, train_on


def sentences(rng, n):
    """Made-up prose in which some words follow others."""
    out = []
    for _ in range(n):
        at = rng.randrange(40)
        for _ in range(rng.randrange(4, 12)):
            out.append(f"v{at}" if rng.random() < 0.9 else f"rare{rng.randrange(3000)}")
            at = (at * 3 + rng.randrange(3)) % 40
        out[-1] += "."
    return " ".join(out)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_scores_count_exactly_and_beat_plain_counts(spark):
    rng = random.Random(1)
    docs = documents(spark, [(i + 200, sentences(rng, rng.randrange(1, 40))) for i in range(200)]).unionByName(odd(spark))
    learn = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(True))
    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 5 for t in tokens(r.text))
    total, distinct = sum(counts.values()), len(counts)
    want = []
    for r in rows:
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        want.append((str(r.doc_id), len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)))
    got = score_texts(docs, learn, coded_words=30, common_words=60, slot_bits=14).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got)
    held = [r for r in got if r.doc_id is not None and r.doc_id >= 200 and r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > 0.93 * sum(r.base_score for r in held)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def plain_foresight(texts, learned):
    """For every learned or held-out text: the places whose last words also stand at an anchor of another learned text."""
    import numpy as np
    import pyarrow as pa

    from tidemark.llm import recall
    from tidemark.llm.words import split_words

    follow, found = {}, {}
    for key, text in texts.items():
        (words,) = split_words(pa.array([text]))
        hashes, doc = recall.token_hashes(words)
        at, anchors = recall.anchors(hashes, doc)
        found[key] = list(zip(at.tolist(), anchors.tolist()))
        for i, (a, k) in enumerate(found[key]):
            if key in learned:
                to = min(at[i + 1] if i + 1 < len(at) else len(hashes), a + recall.FORESIGHT)
                follow.setdefault(k, []).append((key, recall.short(hashes[a:to]).tobytes()))
    return {key: {a: {after for other, after in follow.get(k, []) if other != key} for a, k in own} for key, own in found.items()}


def test_foresight_comes_from_other_texts(spark):
    from tidemark.llm import recall

    rng = random.Random(4)
    shared = sentences(rng, 12)
    texts = {i: " ".join([sentences(rng, 4), *([shared] if i % 4 == 0 else []), sentences(rng, 3)]) for i in range(24)}
    learned = {i for i in texts if i % 3}
    rows = recall.identified(documents(spark, list(texts.items())), F.col("doc_id") % 3 != 0)
    want = plain_foresight(texts, learned)
    some = 0
    for r in rows.join(recall.foreseen_by_document(rows, recall.foresight(rows)), "doc", "left").collect():
        got = {f["at"]: bytes(f["after"]) for f in r.foreseen or []}
        assert set(got) == {a for a, after in want[r.doc_id].items() if after}
        assert all(after in want[r.doc_id][a] for a, after in got.items())
        some += len(got)
    assert some > 50


def test_repeated_texts_cost_few_bits(spark):
    """A text that another learned document holds is foretold; one that only it holds is not."""
    rng = random.Random(9)
    plain = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(400))) for i in range(60)]
    copies = [(i + 100, text) for i, text in plain[:10]]
    rows = {r.doc_id: r for r in score_texts(documents(spark, plain + copies), F.col("doc_id") % 10 != 3).collect()}
    twice = [rows[i].bits_per_byte for i in [*range(10), *range(100, 110)] if i % 100 != 3]
    once = [rows[i].bits_per_byte for i in range(10, 60)]
    assert max(twice) < 0.5 * min(once)
    assert all(math.isclose(rows[i].base_score, rows[i + 100].base_score) for i in range(10))


def test_scores_without_training_rows(spark):
    docs = odd(spark)
    rows = score_texts(docs, F.lit(False)).collect()
    assert len(rows) == docs.count() and all(r.n_known == 0 and r.train_tokens == 0 for r in rows)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_model_is_a_distribution():
    """The probabilities of all continuations of a text add up to one."""
    import numpy as np
    import pyarrow as pa

    from tidemark.llm import lm_score as lm
    from tidemark.llm.words import split_words

    vocabulary = lm.Vocabulary.of(np.arange(1, 8, dtype=np.uint64), np.arange(70, 0, -10), 280, 7, 5)
    rng = np.random.default_rng(0)
    base, counters = rng.integers(1, 9, (6, 2)).astype(float), [rng.integers(0, 9, (1 << 8, 2)).astype(np.float32) for _ in range(3)]
    total = 0.0
    for symbol in range(6):
        place = np.array([0, 1, 2, int(np.flatnonzero(vocabulary.symbols == symbol)[0])])
        doc, tail = np.zeros(4, np.int64), np.zeros(4, np.uint64)
        bits = [lm.mixed_bits(counters, base, lm.coded_bits(vocabulary, vocabulary.hashes[place[:n]], doc[:n], tail[:n], place[:n], 8), doc[:n], 1)[0] for n in (3, 4)]
        total += 2 ** (bits[0] - bits[1])
    assert abs(total - 1) < 1e-9
    assert [len(w.rows) for w in split_words(pa.array([None, ""]))] == [2]


def test_toxicity_of_held_out_documents(spark):
    rng = random.Random(6)
    bad = ["grobnik", "flurx", "zonkhead"]  # invented insults
    rows, labels = [], []
    for i in range(900):
        own = [[f"v{rng.randrange(300)}" for _ in range(rng.randrange(3, 12))] for _ in range(rng.randrange(1, 30))]
        toxic = i % 6 == 0
        if toxic:
            rng.choice(own).insert(1, rng.choice(bad))
        rows.append((i, ". ".join(" ".join(s) for s in own)))
        labels.append((i, int(toxic) if rng.random() > 0.02 else int(not toxic)))
    docs = documents(spark, rows)
    marks = spark.createDataFrame([*labels, (None, 1), (3, None), (5000, 1)], "doc_id long, toxic int")
    model = train_on(docs, marks.where("doc_id < 600"))
    scored = score_toxicity(docs.unionByName(odd(spark).where("doc_id is null")), model)
    assert scored.columns == [*[c for c in docs.columns if c != "score"], "score", "offending"]
    held = [r for r in scored.collect() if r.doc_id is not None and r.doc_id >= 600]
    assert sum((r.score >= 0.7) == (r.doc_id % 6 == 0) for r in held) >= 0.97 * len(held)
    found = [s.sentence for r in held for s in r.offending if r.doc_id % 6 == 0]
    assert len(found) >= 0.9 * 50 and sum(any(b in s for b in bad) for s in found) >= 0.9 * len(found)


def test_toxicity_of_odd_rows(spark):
    docs = odd(spark)
    none = train_on(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    rows = score_toxicity(docs, none).collect()
    assert len(rows) == docs.count() and all(0 <= r.score < 0.7 for r in rows)
    assert score_toxicity(docs.limit(0), none).count() == 0
