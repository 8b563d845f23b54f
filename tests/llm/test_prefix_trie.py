"""The trie of conversations against a dictionary of all prefixes."""

import random
from collections import defaultdict

import numpy as np

from tidemark.llm.prefix_trie import Parentheses, conversation_ends, conversation_paths, prefix_trie


def brute(chats):
    """{(smallest member, depth): (parent, members, children, leaves, saved)} for {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[: d - 1])].add(tuple(turns[:d]))
    out = {}
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        out[min(own), len(node)] = (min(members[node[:-1]]) if node else None, len(own), len(children[node]), sum(not children[n] for n in below), saved)
    return out


def test_parentheses_close_where_they_should():
    rng = random.Random(1)
    for n in (1, 40, 3000):
        bits, depth, left = [], 0, n
        while left or depth:
            up = left and (not depth or rng.random() < 0.55)
            bits.append(int(bool(up)))
            depth, left = depth + (1 if up else -1), left - bool(up)
        want, stack = {}, []
        for i, b in enumerate(bits):
            if b:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.flatnonzero(np.array(bits))
        assert Parentheses(np.array(bits, np.uint8)).find_close(opens).tolist() == [want[i] for i in opens]


def test_trie_equals_all_prefixes(spark):
    rng = random.Random(2)
    # Made-up chats over few texts, with empty ones, many copies and one long chat.
    chats = {c: [("ua"[i % 2], rng.choice(("", "a", "é", "hello"))) for i in range(rng.choice((0, 1, 2, 3, 5)))] for c in range(100, 220)}
    chats |= {c: [("u", "copy"), ("a", "of many")] for c in range(60)} | {7: [("u", str(i % 3)) for i in range(300)]}
    rows = [(c, i, r, t, "x", 1) for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rows += [(c, None, None, None, None, None) for c in chats] + [(None, 1, "u", "no id", "x", 1)]
    paths = conversation_paths(spark.createDataFrame(rows, "conv_id long, place int, role string, text string, path string, node int"))
    want = brute(chats)
    for merged in ("true", "false"):  # the trie in one shard, and in several
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
        got = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved) for r in prefix_trie(paths).collect()}
        assert got == want
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ends = conversation_ends(paths).collect()
    assert len(ends) == len(chats) and sum(r.node == b"" for r in ends) == sum(not t for t in chats.values())
    assert prefix_trie(paths.limit(0)).count() == 0
