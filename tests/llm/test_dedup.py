"""Exact, near, line and passage deduplication against brute force."""

import hashlib
import random
from collections import defaultdict

import pytest
from xxhash import xxh64_intdigest

from tests.llm.rows import documents, odd, words
from tidemark.llm.components import components
from tidemark.llm.exact_dedup import exact_duplicates
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.simhash import anchors, fingerprint, homes, near_fingerprints, simhash_groups
from tidemark.llm.suffix_dedup import repeated_passages


def lower(text):
    return (text or "").encode().lower().decode()


def test_exact_duplicates(spark):
    docs = odd(spark)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lower(r.text)].append(r.doc_id)
    want = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in exact_duplicates(docs, salts=3).collect())
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 80)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    root = {n: n for link in links for n in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: find(n) for n in root if find(n) != n}


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_golay_code_covers_all_words():
    import numpy as np

    table = homes()
    assert (np.bincount(table, minlength=4096) == 2048).all()


def test_linked_fingerprints_meet_at_an_anchor():
    import numpy as np

    rng = random.Random(5)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        one, two = (set(x[x < 1 << 30].tolist()) for x in anchors(np.array([a, b], np.uint64)))
        assert one & two


def test_near_fingerprints(spark):
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, (1 << 64) - 1]
    marks = set(centres)
    for c in centres:  # dense groups and chains
        for _ in range(60):
            c ^= 1 << rng.randrange(64) ^ 0
            marks.add(c)
    marks = sorted(marks)
    root = {m: m for m in marks}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(marks):
        for b in marks[:i]:
            if (a ^ b).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = near_fingerprints(spark.createDataFrame([(signed(m),) for m in marks], "bits long"))
    for r in links.collect():
        assert ((r.a ^ r.b) % (1 << 64)).bit_count() <= 4 or find(r.a % (1 << 64)) == find(r.b % (1 << 64))
    got = {r.node: r.root for r in components(links).collect()}
    groups, want = defaultdict(set), defaultdict(set)
    for m in marks:
        groups[got.get(signed(m), signed(m))].add(m)
        want[find(m)].add(m)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_simhash_groups(spark):
    base = words(400, 2)
    changed = [[*base[:i], "new", *base[i + 1 :]] for i in (5, 100, 250)]
    docs = documents(spark, [(50, " ".join(base)), *((40 + i, " ".join(c)) for i, c in enumerate(changed)), (7, " ".join(words(400, 3)))]).unionByName(odd(spark))
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    want = []
    for doc_id, mark in rows:
        reached, todo = {mark}, [mark]
        while todo:
            at = todo.pop()
            new = {m for _, m in rows if (m ^ at).bit_count() <= 4} - reached
            reached |= new
            todo += new
        want.append((doc_id, f"{mark:016x}", min((i for i, m in rows if m in reached and i is not None), default=None)))
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in simhash_groups(docs).collect())
    assert fingerprint("B c") == fingerprint(" b\tC ")
    assert simhash_groups(docs.limit(0)).count() == 0


def near(a, b):
    if a == b:
        return True
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) <= 1 and any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b)))


def test_dedup_lines(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choice("abc d") for _ in range(rng.randrange(6, 14))) for _ in range(25)]
    texts = []
    for _ in range(40):
        own = []
        for line in rng.choices(lines, k=4):
            i, way = rng.randrange(len(line)), rng.randrange(5)
            own.append([line, line, line[:i] + "é" + line[i:], line[:i] + line[i + 1 :], line[:i] + "x" + line[i + 1 :]][way])
        texts.append("\n".join(own))
    docs = documents(spark, [(i, t) for i, t in enumerate(texts)]).unionByName(odd(spark).where("doc_id is null or doc_id > 50"))
    seen, want = [], {}
    for i, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            if len(line) < 5 or not any(near(line, s) for s in seen):
                kept.append(line)
            seen += [line] if len(line) >= 5 else []
        want[i] = "\n".join(kept)
    got = dedup_lines(docs, min_chars=5)
    assert got.columns == [*docs.columns, "dropped_lines"] and got.count() == docs.count()
    assert {r.doc_id: r.text for r in got.where("doc_id < 50").collect()} == want


def test_dedup_lines_odd_rows(spark):
    docs = odd(spark)
    got = sorted((str(r.doc_id), str(r.text), r.dropped_lines) for r in dedup_lines(docs, min_chars=3).collect())
    assert len(got) == docs.count()
    assert [g for g in got if g[2]] == [("5", "", [0])]  # the second "A"; "one two three" and "ONE two Three" differ in more than one letter
    assert dedup_lines(docs.limit(0)).count() == 0


def test_dedup_short_lines(spark):
    docs = documents(spark, [(1, "Les.\n\nLos.\nLes."), (2, "Les.\n  \n\nLas.\n  \nnew")])
    got = {r.doc_id: (r.text, r.dropped_lines) for r in dedup_lines(docs).collect()}
    assert got == {1: ("Les.\n\nLos.", [3]), 2: ("  \n\nLas.\n  \nnew", [0])}


def plain_passages(texts, n):
    """Per document the words that lie in a run of n words which another document holds."""
    where = defaultdict(set)
    split = {k: lower(t).encode().split() for k, t in texts.items()}
    for k, w in split.items():
        for i in range(len(w) - n + 1):
            where[tuple(w[i : i + n])].add(k)
    return {k: {j for i in range(len(w) - n + 1) if len(where[tuple(w[i : i + n])]) > 1 for j in range(i, i + n)} for k, w in split.items()}


def test_repeated_passages(spark):
    rng = random.Random(4)
    shared = [words(rng.choice((49, 50, 51, 60, 130, 400)), 100 + i) for i in range(12)]
    texts = {}
    for i in range(60):
        parts = [words(rng.randrange(0, 120), 1000 + i), rng.choice(shared), words(rng.randrange(0, 90), 2000 + i), rng.choice(shared)]
        texts[i] = (" " if i % 2 else "\n").join(w.upper() if i % 5 == 0 else w for p in parts for w in p)
    docs = documents(spark, [(i, t) for i, t in texts.items()]).unionByName(odd(spark).where("doc_id is null or doc_id > 60"))
    got = defaultdict(set)
    for r in repeated_passages(docs).collect():
        assert r.passage.encode().split() == texts[r.doc_id].encode().split()[r.start_word : r.end_word]
        assert r.other_doc_id != r.doc_id
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
    assert dict(got) == {k: v for k, v in plain_passages(texts, 50).items() if v}
    assert repeated_passages(docs.limit(0)).count() == 0


def test_passages_repeated_many_times(spark):
    block, phrase = words(60, 1), words(12, 2)
    texts = {1: block * 40, 2: block * 40}
    for i in range(3, 60):  # one phrase in many documents, at the end of a passage that only two of them hold
        texts[i] = [*words(45, 77 if i in (20, 40) else 100 + i), *phrase, *words(45, 200 + i)]
    texts = {k: " ".join(w) for k, w in texts.items()}
    got = defaultdict(set)
    for r in repeated_passages(documents(spark, texts.items())).collect():
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
        assert r.other_doc_id == {1: 2, 2: 1, 20: 40, 40: 20}[r.doc_id]
    assert dict(got) == {k: v for k, v in plain_passages(texts, 50).items() if v}


def test_passage_classes(spark):
    one, two, three = words(60, 1), words(70, 2), words(55, 3)
    texts = {i: [*words(30, 100 + i, 10**12), *one, *words(30, 200 + i, 10**12)] for i in range(10, 90)}
    texts |= {1: [*two, *three], 2: two, 3: [*words(9, 5), *three], 4: [*words(80, 6, 10**12), *one, *words(70, 7, 10**12), *words(60, 8)], 5: words(60, 8)}
    rows = repeated_passages(documents(spark, [(k, " ".join(w)) for k, w in texts.items()])).collect()
    classes = defaultdict(set)
    for r in rows:
        classes[r.class_id].add((r.doc_id, r.start_word))
    alike = {(i, 30) for i in range(10, 90)} | {(4, 80)}
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, [alike, {(1, 0), (2, 0), (3, 9)}, {(4, 210), (5, 0)}]))
    assert all(r.other_doc_id == (4 if r.doc_id > 9 else 10) for r in rows if (r.doc_id, r.start_word) in alike)
