"""Passages of benchmark items in a corpus, found by one Aho-Corasick automaton.

Every run of ``WINDOW`` words in an item is a pattern; a shorter item is a
pattern as a whole. The patterns are sequences of word numbers, so spelling is
compared once per word, and one scan of a text finds them all. Only texts with
a match are read again, to turn word places into places in the original text.

Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z
are lower-cased. Punctuation, spaces and line breaks do not matter.

The automaton is built by each worker from the distinct patterns, which are
broadcast. Benchmarks of more than ``PATTERNS`` patterns are dealt into several
automata of at most about that size, and the texts are scanned once for each.

Defined results: NULL and blank texts have no words and no matches, and items
without words match nothing. Items with the same id are one item; an item
without an id marks words but is not listed.
"""

from __future__ import annotations

import re
import uuid
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

WINDOW = 10
#: Patterns of one automaton; each takes some hundred bytes for every word.
PATTERNS = 100_000
WORD = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMAL = bytes(c if re.match(WORD, bytes([c])) else 32 for c in bytes(range(256)).lower())


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class PassageFinder:
    """Finds patterns, each a string of words with the ids of its items."""

    def __init__(self, patterns: list[tuple[str, list[str]]]):
        self.numbers: dict[bytes, int] = {}
        self.items = [items for _, items in patterns]
        self.lengths = []
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        for i, (pattern, _) in enumerate(patterns):
            words = pattern.encode().split(b" ")
            self.lengths.append(len(words))
            key = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
            self.automaton.add_word(key, i)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, the places of words in passages, and the items."""
        words = words_of(text)
        if not words or not self.items:
            return len(words), np.empty(0, np.int64), set()
        numbers = tuple(map(self.numbers.get, words, repeat(0)))
        matches = list(self.automaton.iter(numbers))
        change = np.zeros(len(words) + 1, np.int64)
        for end, pattern in matches:
            change[end + 1 - self.lengths[pattern]] += 1
            change[end + 1] -= 1
        patterns = {pattern for _, pattern in matches}
        return len(words), np.flatnonzero(change.cumsum()), {i for p in patterns for i in self.items[p]}


def character_spans(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """First and last character (exclusive) of each run of hit words in ``text``."""
    data = text.encode()
    words = [m.span() for m in re.finditer(WORD, data.lower())]
    breaks = np.flatnonzero(np.diff(hit) > 1) + 1
    runs = [(words[run[0]][0], words[run[-1]][1]) for run in np.split(hit, breaks)]
    starts = np.append(0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))
    return [(int(starts[a]), int(starts[b])) for a, b in runs]


def item_patterns(items: DataFrame, window: int) -> DataFrame:
    """Distinct ``pattern`` strings and the ids of the ``items`` that hold them."""

    @F.arrow_udf("array<string>")
    def patterns(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            words = words_of(text)
            starts = range(max(1, len(words) - window + 1)) if words else ()
            found.append([b" ".join(words[i : i + window]).decode() for i in starts])
        return pa.array(found, pa.list_(pa.string()))

    return (
        items.select(F.col("item_id").cast("string").alias("item"), F.explode(patterns("text")).alias("pattern"))
        .groupBy("pattern")
        .agg(F.collect_set("item").alias("items"))
    )


_FINDERS: dict[str, PassageFinder] = {}


def worker_finder(key: str, shared) -> PassageFinder:
    if key not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[key] = PassageFinder(shared.value)
    return _FINDERS[key]


def scan(docs: DataFrame, patterns: list[tuple[str, list[str]]]) -> DataFrame:
    """``docs`` with ``words``, and ``hit`` and ``items`` extended by what these patterns find."""
    shared, key = docs.sparkSession.sparkContext.broadcast(patterns), uuid.uuid4().hex
    kind = pa.struct([("n", pa.int64()), ("hit", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n:long,hit:array<long>,items:array<string>>")
    def find(texts: pa.Array) -> pa.Array:
        finder = worker_finder(key, shared)
        rows = []
        for text in texts:
            n, hit, items = finder.find(text.as_py())
            rows.append({"n": n, "hit": hit, "items": list(items)})
        return pa.array(rows, kind)

    found = docs.withColumn("found", find.asNondeterministic()("text"))
    return found.select(
        "doc_id",
        "text",
        F.col("found.n").alias("words"),
        F.array_union("hit", "found.hit").alias("hit"),
        F.array_union("items", "found.items").alias("items"),
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, patterns: int = PATTERNS) -> DataFrame:
    """Per document ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``n_hit`` counts the words inside passages, ``items`` lists the ids of the
    items in order, and ``spans`` holds the passages as characters ``start`` to
    ``end`` (exclusive) of the original text.
    """
    folder = run_folder(docs.sparkSession, "decontamination")
    known = stage(item_patterns(items, window), folder, "patterns")
    groups = max(1, -(-known.count() // patterns))
    found = docs.select(
        "doc_id",
        "text",
        F.array().cast("array<long>").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    for group in range(groups):
        if group:  # one automaton at a time in a worker's memory
            found = stage(found, folder, "scanned")
        chosen = known.filter(F.pmod(F.xxhash64("pattern"), F.lit(groups)) == group)
        found = scan(found, [tuple(row) for row in chosen.collect()])

    @F.arrow_udf("array<struct<start:long,end:long>>")
    def spans(texts: pa.Array, hits: pa.Array) -> pa.Array:
        rows = [
            [dict(zip(("start", "end"), span)) for span in character_spans(text.as_py(), np.sort(hit))]
            if len(hit)
            else []
            for text, hit in zip(texts, map(np.asarray, hits.to_pylist()))
        ]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))

    return found.select(
        "doc_id",
        F.col("words").alias("n_words"),
        F.size("hit").cast("long").alias("n_hit"),
        F.array_sort("items").alias("items"),
        spans("text", "hit").alias("spans"),
    )


def contamination_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document how much of it stems from the benchmark, with a digest of the item ids."""
    return find_passages(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.concat_ws(",", F.transform("spans", lambda s: F.concat_ws(":", s.start, s.end))).alias("spans"),
    )
