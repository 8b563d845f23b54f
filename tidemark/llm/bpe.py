"""Byte-pair encoding of a corpus with a lexicon of its frequent words.

The vocabulary and merges come from a tokenizer file for BPE with word ends.  The corpus's most
frequent words are encoded once and compiled into a minimal acyclic transducer: words share beginnings
and endings, and the numbers along a word's path add up to its place in a table of ids.  Executors
map the file into memory.  Words it lacks are merged by the rules, with the same result.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.workers import begin
from tidemark.sources.workspace import scratch_dir

_SPACE = regex.compile(r"\p{White_Space}+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_OUT_BYTES = 1 << 20
_MERGED_AT_ONCE = 4096
_LONG_WORD = 64


class Merges:
    """The rules of a tokenizer file: word pattern, vocabulary and merges."""

    def __init__(self, spec: str):
        rules = json.loads(spec)
        self.ids: dict[str, int] = rules["model"]["vocab"]
        self.suffix: str = rules["model"]["end_of_word_suffix"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in rules["model"]["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pattern = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.names = {i: t for t, i in (self.ids | self.special).items()}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Printable bytes stand for themselves, the others for the characters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = iter(range(256, 512))
        self.letters = [chr(b if b in printable else next(others)) for b in range(256)]
        # The same rules over ids, for many words at once.
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_rank = keys[order], np.array(list(self.rank.values()), np.int64)[order]
        self.made = np.zeros(max(self.rank.values(), default=-1) + 1, np.int64)
        self.made[list(self.rank.values())] = [self.ids[a + b] for a, b in self.rank]
        self.letter_ids = np.array([self.ids[x + end] for end in ("", self.suffix) for x in self.letters], np.int64)
        self.letter_ranks = self._ranks(self.letter_ids[:, None], self.letter_ids) if len(self.made) else np.zeros((512, 512), np.int64)

    def words(self, text: str | None) -> list[str]:
        """The text's words in order, as white space separates them; special tokens stand alone, marked by a line feed."""
        text = text or ""
        if self.specials is None or not any(s in text for s in self.special):
            return self._plain(text)
        return [w for i, part in enumerate(self.specials.split(text)) for w in (["\n" + part] if i % 2 else self._plain(part))]

    @staticmethod
    def _plain(text: str) -> list[str]:
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # letters are lowered one by one
        text = text.lower()
        if _SEPARATORS.search(text):  # Python counts these as white space, the tokenizer does not
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; the pattern may split a word further."""
        split = [[] if w[0] == "\n" else self.pattern.findall(w) for w in words]
        parts = list(dict.fromkeys(chain.from_iterable(split)))
        ids = dict(zip(parts, self._merge([p.encode("utf-8", "surrogatepass") for p in parts])))
        return [[i for p in found for i in ids[p]] if found or w[0] != "\n" else [self.special[w[1:]]] for w, found in zip(words, split)]

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Ranks of pairs of ids; pairs that are never merged rank last."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_rank[at], len(self.made))

    def _merge(self, words: list[bytes]) -> list[list[int]]:
        """The pair of lowest rank is merged first, the leftmost of equals; one pair of every word at a time."""
        out: list[list[int]] = [[]] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        while order and (len(words[order[-1]]) > _LONG_WORD or not len(self.made)):
            i = order.pop()
            out[i] = self._merge_long(words[i])
        for start in range(0, len(order), _MERGED_AT_ONCE):
            row = np.array(order[start : start + _MERGED_AT_ONCE])
            width = len(words[row[-1]])
            data = np.frombuffer(b"".join([words[i].ljust(width, b"\0") for i in row]), np.uint8).reshape(-1, width)
            size = np.array([len(words[i]) for i in row])
            place = np.arange(width)
            letter = data + 256 * (place == size[:, None] - 1)  # the last one carries the word's end
            ids, rank = self.letter_ids[letter], np.full(letter.shape, len(self.made), np.int64)
            rank[:, :-1] = np.where(place[1:] < size[:, None], self.letter_ranks[letter[:, :-1], letter[:, 1:]], len(self.made))
            while len(row):
                best = rank.argmin(axis=1)
                low = rank[np.arange(len(row)), best]
                on = low < len(self.made)
                for i, n, found in zip(row[~on].tolist(), size[~on].tolist(), ids[~on].tolist()):
                    out[i] = found[:n]
                row, size, ids, rank, best = row[on], size[on] - 1, ids[on], rank[on], best[on]
                at, kept = np.arange(len(row)), np.ones(ids.shape, bool)
                ids[at, best] = self.made[low[on]]
                kept[at, best + 1] = False  # every word gets shorter by one
                ids, rank = (x[kept].reshape(len(row), x.shape[1] - 1) for x in (ids, rank))
                after = np.minimum(best + 1, ids.shape[1] - 1)
                rank[at, best] = np.where(best + 1 < size, self._ranks(ids[at, best], ids[at, after]), len(self.made))
                at, best = at[best > 0], best[best > 0]
                rank[at, best - 1] = self._ranks(ids[at, best - 1], ids[at, best])
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue, for words of any length."""
        parts = [self.letters[b] for b in word]
        parts[-1] += self.suffix
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := self.rank.get((a, b))) is not None]
        heapify(queue)
        while queue:
            _, i, a, b = heappop(queue)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j] = a + b, ""
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (r := self.rank.get((parts[x], parts[y]))) is not None:
                    heappush(queue, (r, x, parts[x], parts[y]))
        return [self.ids[p] for p in parts if p]


class Lexicon:
    """A minimal acyclic transducer over the UTF-8 bytes of words, in one array that can be mapped."""

    def __init__(self, table: np.ndarray):
        states, steps, words = (int(x) for x in table[:3])
        sizes = [steps, steps, steps, states, words + 1]
        cuts = np.cumsum([3, *sizes])
        self.keys, self.to, self.skip, self.final, self.first = (table[a:b] for a, b in zip(cuts, cuts[1:]))
        self.ids = table[cuts[-1] :]

    @staticmethod
    def compile(words: Iterable[bytes], encode) -> np.ndarray:
        """Build from sorted distinct words; states with the same endings are merged as soon as they are complete."""
        words = list(words)
        known: dict[tuple, int] = {}
        done: list[tuple[bool, tuple]] = []

        def close(state: list) -> int:
            key = (state[0], tuple(state[1]))
            if key not in known:
                known[key] = len(done)
                done.append(key)
            return known[key]

        path: list[list] = [[False, []]]  # the last word's states: final, steps
        last = b""
        for word in [*words, None]:
            same = 0
            while word is not None and same < min(len(word), len(last)) and word[same] == last[same]:
                same += 1
            for depth in range(len(last), same, -1):
                path[depth - 1][1].append((last[depth - 1], close(path.pop())))
            if word is not None:
                path += [[False, []] for _ in word[same:]]
                path[-1][0] = True
                last = word
        root = close(path[0])
        held = np.zeros(len(done), np.int64)  # words below each state; steps lead to earlier states
        keys, to, skip = [], [], []
        for number, (final, steps) in enumerate(done):
            passed = int(final)
            for byte, target in steps:
                keys.append((len(done) - 1 - number if number != root else 0) << 8 | byte)
                to.append(len(done) - 1 - target)
                skip.append(passed)
                passed += held[target]
            held[number] = passed
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        ids = encode([w.decode("utf-8", "surrogatepass") for w in words]) if words else []
        parts = [[len(done), len(keys), len(words)], *(np.array(x, np.int64)[order] for x in (keys, to, skip)), [int(f) for f, _ in reversed(done)],
                 np.cumsum([0, *map(len, ids)]), np.array([i for x in ids for i in x], np.int64)]
        return np.concatenate([np.asarray(x, np.int64) for x in parts])

    def find(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in the table of ids, -1 if it is not in the lexicon; all words step together."""
        place = np.full(len(words), -1, np.int64)
        if not words or not len(self.keys):
            return place
        size = np.fromiter(map(len, words), np.int64, len(words))
        data, start = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
        at, state, total, depth = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        while len(at):
            ended = size[at] == depth
            hit = ended & (self.final[state] > 0)
            place[at[hit]] = total[hit]
            at, state, total = at[~ended], state[~ended], total[~ended]
            key = state << 8 | data[start[at] + depth]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[step] == key
            at, step = at[on], step[on]
            state, total, depth = self.to[step], total[on] + self.skip[step], depth + 1
        return place


@lru_cache(maxsize=2)
def _merges(spec: str) -> Merges:
    return Merges(spec)


class Encoder:
    """Encodes texts with a lexicon, and remembers other words up to a bound."""

    MOST_WORDS = 300_000

    def __init__(self, spec: str, table: np.ndarray):
        self.merges, self.lexicon = _merges(spec), Lexicon(table)
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.spelled: list[str] = []
        self.flat, self.start = array("i"), array("q", [0])

    def _learn(self, words: set[str]) -> None:
        if len(self.number) > self.MOST_WORDS:
            self._forget()
        new = [w for w in words if w not in self.number]
        places = self.lexicon.find([w.encode("utf-8", "surrogatepass") for w in new]).tolist()
        merged = iter(self.merges.encode([w for w, place in zip(new, places) if place < 0]))
        for word, place in zip(new, places):
            ids = next(merged) if place < 0 else self.lexicon.ids[self.lexicon.first[place] : self.lexicon.first[place + 1]].tolist()
            self.number[word] = len(self.spelled)
            self.spelled.append(" ".join([self.merges.names[i] for i in ids]))
            self.flat.extend(ids)
            self.start.append(len(self.flat))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All ids in a row, where each text's begin (and the last ends), and what each text's ids spell."""
        rows = [self.merges.words(t) for t in texts]
        words = list(chain.from_iterable(rows))
        self._learn(set(words))
        number = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        start = np.array(self.start, np.int64)
        size = np.diff(start)[number] if len(start) > 1 else number
        ends = np.concatenate(([0], np.cumsum(size)))
        ids = np.array(self.flat, np.int32)[np.repeat(start[number] - ends[:-1], size) + np.arange(ends[-1])]
        cuts = np.cumsum([0, *map(len, rows)])
        spelled = list(map(self.spelled.__getitem__, number.tolist()))
        return ids, ends[cuts], [" ".join(spelled[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]


@lru_cache(maxsize=1)
def _encoder(spec: str, lexicon: str) -> Encoder:
    """One for all tasks of a Python worker."""
    return Encoder(spec, np.memmap(lexicon, np.int64, "r"))


def _forget() -> None:
    _encoder.cache_clear()
    _merges.cache_clear()


def frequent_words(docs: DataFrame, spec: str, most: int) -> list[str]:
    """The ``most`` commonest words of all texts, counted over every document; ties in code point order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("bpe", _forget)
        merges, counts = _merges(spec), Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(merges.words(text.as_py()))
                if len(counts) > 200_000:
                    yield out()
                    counts.clear()
        yield out()

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.orderBy(F.desc("n"), "word").limit(most).select("word").toArrow().column(0).to_pylist()


def _ship(docs: DataFrame, table: np.ndarray) -> str:
    """Write the lexicon to the shared folder and have every executor fetch it; returns its name there."""
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'lexicon')}.bin"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for at in range(0, table.nbytes, 1 << 20):
        out.write(bytearray(table.tobytes()[at : at + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encode_corpus(docs: DataFrame, tokenizer: str, lexicon_words: int = 150_000) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text), by the tokenizer file ``tokenizer``.

    ids are those of the whole text without added special tokens; decoded is what they spell, tokens joined by
    spaces.  Null and empty texts have no ids and decode to the empty text.  ``lexicon_words`` bounds the
    lexicon and affects only speed.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    merges = _merges(spec)
    words = sorted(w.encode("utf-8", "surrogatepass") for w in frequent_words(docs, spec, lexicon_words))
    name = _ship(docs, Lexicon.compile(words, merges.encode))
    rules = docs.sparkSession.sparkContext.broadcast(spec)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("bpe", _forget)
        encoder = _encoder(rules.value, SparkFiles.get(name))
        for batch in batches:
            at, texts, held = 0, [], 0
            for number, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held > _OUT_BYTES or number == batch.num_rows:
                    ids, ends, decoded = encoder.encode(texts)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())],
                        ["doc_id", "ids", "decoded"])
                    at, texts, held = number, [], 0

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, ids array<int>, decoded string")
