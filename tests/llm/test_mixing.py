"""Apportionment and mixing against a plain seat-by-seat version."""

import random
from fractions import Fraction

from pyspark.sql import functions as F

from tests.llm.rows import documents, odd, words
from tidemark.llm.mixing import apportion, mix_sources, source_targets


def test_apportion_gives_the_highest_quotients(spark):
    rng = random.Random(8)
    rows = []
    for group in range(30):
        votes = [rng.choice((0, rng.randrange(1, 10), rng.randrange(1, 5000))) for _ in range(rng.randrange(1, 9))]
        house = rng.choice((0, 1, 3, 50, 1001))
        rows += [(group, i, float(v), house, 10**9) for i, v in enumerate(votes)]
    got = {(r.g, r.p): r.seats for r in apportion(spark.createDataFrame(rows, "g int, p int, votes double, house long, most long"), ["g"], ["p"]).collect()}
    for group in range(30):
        own = [r for r in rows if r[0] == group]
        seats = dict.fromkeys((r[1] for r in own), 0)
        for _ in range(own[0][3] if any(r[2] for r in own) else 0):
            best = max(own, key=lambda r: (Fraction(r[2]) / (2 * seats[r[1]] + 1), -r[1]))
            seats[best[1]] += 1
        assert {p: got[group, p] for p in seats} == seats


def plain_targets(sizes, weights):
    left, full = set(sizes), {}
    while True:
        rest, w = sum(sizes.values()) - sum(full.values()), sum(weights[s] for s in left)
        over = {s for s in left if rest * weights[s] / w > 3 * sizes[s] + 1e-9}
        if not over:
            return full | {s: rest * weights[s] / w for s in left}
        full |= {s: 3 * sizes[s] for s in over}
        left -= over


def test_targets_stop_at_three_times_the_size(spark):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 40, "e": 300, "f": 7, None: 5}
    order = sorted(s for s in sizes if s) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1), 3)
    for r in got.collect():
        assert abs(r.target - plain_targets(sizes, weights)[r.source]) < 1e-6


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    docs = documents(spark, [(i, " ".join(words(rng.randrange(0, 400), i)), rng.choice("aaaaaabcd")) for i in range(400)]).repartition(5)
    mixed = mix_sources(docs, (5, 2, 1), shard_rows=100)
    assert mixed.columns == [*[c for c in docs.columns if c != "size"], "size", "source_size", "target", "taken", "copies"]
    rows = mixed.collect()
    assert len(rows) == 400 and all(0 <= r.taken <= 3 * r.size == 3 * len(r.text.split()) and r.copies <= 3 for r in rows)
    for source in "abcd":
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.01 * own[0].target + 5 * 32
    again = mix_sources(docs.repartition(3), (5, 2, 1), shard_rows=100)
    assert sorted((r.doc_id, r.taken) for r in again.collect()) == sorted((r.doc_id, r.taken) for r in rows)
    other = mix_sources(docs, {"a": 1, "b": 1}, seed=3).groupBy("source").agg(F.sum("taken").alias("n")).collect()
    assert {r.source: r.n > 0 for r in other} == {"a": True, "b": True, "c": False, "d": False}


def test_mix_of_odd_rows(spark):
    docs = odd(spark)
    rows = mix_sources(docs, (5, 2, 1)).collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    assert mix_sources(docs.limit(0), (5, 2, 1)).count() == 0
    assert [r.taken for r in mix_sources(docs.where("text is null"), (5, 2, 1)).collect()] == [0, 0]


def test_small_sources_reach_their_target_beside_many_shards(spark):
    rows = [(i, "w " * 8, "big") for i in range(6000)] + [(10_000 + i, "w " * 8, "small") for i in range(40)]
    mixed = mix_sources(documents(spark, rows), [1, 1], shard_rows=20)  # 300 shards of the large source, 2 of the small one
    got = {r.source: (r.target, r.taken) for r in mixed.groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert got["small"][0] == 3 * 320 and abs(got["small"][1] - got["small"][0]) <= 2 * 32
    assert abs(got["big"][1] - got["big"][0]) <= 32
