"""BPE against the tokenizers library, WARC round trips and top-k searches against brute force."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, odd, words
from tidemark.llm.bpe import Lexicon, Merges, encode_corpus
from tidemark.llm.topk import SortedLists, top_inner_products
from tidemark.llm.warc import MAGIC, archive_round_trip, read_archives, record, write_archives

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(TOKENIZER)


def texts():
    rng = random.Random(12)
    letters = "abcdefghijklmnop  \n'stéßüñÀΣσςİıǅ漢字かな한국12٣½²#!?.,-_<|> \u0085​ é\x1c\x7f🎉👩‍👧"
    made = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(1500)]
    return [*ODD_TEXTS, *made, "we'll they're I'M don't", "a<|endoftext|> b<|startoftext|>", "<|endoftext|", "x" * 5000, "漢" * 400, "supercalifragilistic" * 30]


def test_words_are_encoded_as_the_library_does(library):
    merges = Merges(open(TOKENIZER, encoding="utf-8").read())
    for text in texts():
        got = [i for ids in merges.encode(merges.words(text)) for i in ids]
        assert got == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_lexicon_finds_its_words_only():
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(["ing", "er", "a", "th", "é"], k=rng.randrange(1, 6))).encode() for _ in range(2000)})
    inside, outside = words[::2], words[1::2]
    lexicon = Lexicon(Lexicon.compile(inside, lambda ws: [[len(w), ord(w[0])] for w in ws]))
    place = lexicon.find(inside)
    assert place.tolist() == list(range(len(inside))) and (lexicon.find(outside) == -1).all()
    assert len(lexicon.final) < sum(map(len, inside)) / 5
    assert [lexicon.ids[lexicon.first[p] : lexicon.first[p + 1]].tolist() for p in place] == [[len(w.decode()), ord(w.decode()[0])] for w in inside]
    assert Lexicon(Lexicon.compile([], None)).find([b"a"]).tolist() == [-1]


@pytest.mark.parametrize("lexicon_words", [0, 300])
def test_corpus_round_trip(spark, library, lexicon_words):
    docs = documents(spark, enumerate(texts())).unionByName(odd(spark).where("doc_id is null"))
    got = sorted((str(r.doc_id), r.ids, r.decoded) for r in encode_corpus(docs, TOKENIZER, lexicon_words).collect())
    ids = [(str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    assert got == sorted((i, x, library.decode(x, skip_special_tokens=False)) for i, x in ids)
    assert encode_corpus(docs.limit(0), TOKENIZER).count() == 0


def test_pipeline_returns_decoded_text(spark, library):
    row = corpus_pipeline.encode(spark, documents(spark, [(1, "one two")]), "").first()
    assert row.ids and row.decoded == library.decode(row.ids, skip_special_tokens=False)


def pages(spark, rows):
    return spark.createDataFrame([(i, f"http://made.up/{i}", h, 1, "x") for i, h in rows], "page_id long, url string, html string, start int, digest string")


def test_pages_come_back_from_archives(spark):
    bodies = [None, "", "", "<p>same</p>", "<p>same</p>\r\n\r\n", "ä" * 70_000, *["<p>same</p>"] * 5, *(" ".join(words(200, i)) for i in range(30))]
    rows = [(i * 3, b) for i, b in enumerate(bodies)]
    got = {r.record_id: r for r in archive_round_trip(pages(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, body in rows:
        data = (body or "").encode()
        first = min(j for j, b in rows if (b or "") == (body or ""))
        r = got[f"urn:page:{i}"]
        assert (r.warc_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert r.payload_bytes == len(data) and r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert r.payload is None if first != i else bytes(r.payload) == data


def test_odd_pages(spark, tmp_path):
    rows = [(None, "a"), (None, None), (4, "a"), (4, "a"), (5, "a\x00"), (6, "zz"), (7, "zz")]
    paths = write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=2)
    got = sorted((r.record_id, r.warc_type, str(r.refers_to)) for r in read_archives(spark, paths).collect())
    assert got == sorted([("urn:page:", "response", "None")] * 2 + [("urn:page:4", "response", "None")] * 2
                         + [("urn:page:5", "response", "None"), ("urn:page:6", "response", "None"), ("urn:page:7", "revisit", "urn:page:6")])
    assert write_archives(pages(spark, []), str(tmp_path / "none")) == [] and read_archives(spark, []).count() == 0


@pytest.mark.parametrize("split", [50, 701, 1 << 20])
def test_splits_own_each_record_once(spark, tmp_path, split):
    rng = random.Random(7)
    payloads = [rng.randbytes(rng.randrange(2000)) + MAGIC + b"\x00" * 7 + rng.randbytes(9) for _ in range(40)]  # looks like a member, but is none
    path = tmp_path / "a.warc.gz"
    path.write_bytes(b"".join(record(i, "u\r\nx", p, None, "2000-01-01T00:00:00Z") for i, p in enumerate(payloads)))
    assert gzip.decompress(path.read_bytes()).count(b"WARC/1.1") == 40
    got = {r.record_id: bytes(r.payload) for r in read_archives(spark, [str(path)], split).collect()}
    assert got == {f"urn:page:{i}": p for i, p in enumerate(payloads)}


def plain_top(rows, k):
    out = []
    for q, v in rows:
        scores = sorted((-int(np.dot(v, c)), i) for i, c in rows if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def test_top_inner_products(spark):
    rng = np.random.default_rng(5)
    spread = np.array([200, 90, 40, 9, 3, 1])
    vectors = [(rng.normal(size=6) * spread).astype(int).tolist() for _ in range(300)]
    vectors += [vectors[0]] * 12 + [[0] * 6] * 8  # copies and ties
    rows = list(enumerate(vectors))
    table = spark.createDataFrame([*rows, rows[5], (None, [1] * 6), (900, None), (901, [1, None, 1, 1, 1, 1])], "vec_id long, vector array<long>")
    got = top_inner_products(table, table, 5, block_rows=60, query_rows=50).collect()
    assert sorted(tuple(r) for r in got) == plain_top(rows, 5)
    assert top_inner_products(table.limit(0), table, 5).count() == 0 and top_inner_products(table, table.limit(0), 5).count() == 0
    assert len(top_inner_products(table.where("vec_id < 3"), table.where("vec_id < 3")).collect()) == 6


def test_inner_products_of_large_values(spark):
    """A few very large components, up to those whose products leave the range of a long."""
    rng = np.random.default_rng(8)
    vectors = rng.integers(-300, 300, (80, 4)).tolist()
    vectors[7][2], vectors[11][0], vectors[12][0], vectors[13][0], vectors[14] = 256 * 10**9, 2**62, -(2**63), 2**63 - 1, [2**26 + 1] * 4
    rows = list(enumerate(vectors))
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = []
    for q, v in rows:
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(v, c)))), i) for i, c in rows if i != q)
        want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    got = top_inner_products(table, table, 5, block_rows=30, query_rows=30).collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_search_stops_before_the_lists_end():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5000, 8)) * np.array([500, 60, 30, 10, 5, 3, 2, 1])
    lists = SortedLists(np.arange(5000), np.floor(vectors))
    read = []
    lists.ids = type("Counted", (np.ndarray,), {"__getitem__": lambda s, i: (read.append(np.size(i)), np.ndarray.__getitem__(s, i))[1]})(5000, np.int64)
    np.ndarray.__setitem__(lists.ids, slice(None), np.arange(5000))
    lists.best(-1, np.floor(vectors[3]), 5)
    assert sum(read) < 5000
