"""Phrases whose words stand together far more often than apart.

The corpus is a weighted de Bruijn graph: its nodes are runs of three words, and
its edges are runs of four, which join two overlapping nodes. Only edges are
counted in the texts. Where a piece of text ends, a shorter run is counted in
place of the missing edge. All that leaves a node is its flow, so the count of any
shorter phrase is the sum of the edges that start with it, plus the pieces that
end within it.

Texts are counted block by block, runs are shuffled by their first two words, and
what starts with them is added up there, so that only frequent phrases and the sums
of single words go on. A few pairs of words start a large share of all runs. These
are found in a sample beforehand, and their runs are spread by node instead. The
sample decides where runs are added up, not how often they count.

A phrase that nearly always continues with the same word, or follows the same
one, is an inner point of an unbranched path. Such paths are compacted: the
phrase gives way to the longer one, up to the length of an edge.

A phrase of ``a`` occurrences, cut into two parts that occur ``l`` and ``r`` times,
has the score 2,000,000 * a / (l + r), rounded down; the weakest cut counts.

Texts are lower-cased (A-Z only) and end a piece at punctuation marks and line
breaks; words end at spaces and tabs. Defined results: a NULL text is empty, and
documents without a language form one of their own, ``und``. Repeated rows count
as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windward.llm.sampling import bounded_sample
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Words of an edge.
LENGTH = 4
#: Bytes of text that are counted at a time, and rows that are added up at a time.
BLOCK, ROWS = 1 << 22, 100_000
#: Documents in which busy pairs are looked for, and the share of all runs that
#: makes a pair busy.
SAMPLE, BUSY = 5000, 0.0005
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b",,,,,,,,,, ")


RUNS = "lang string, run string, n long"
FIRST_PAIR = "concat_ws(' ', lang, substring_index(run, ' ', 2))"


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def blocks_of(texts: Iterable[bytes]) -> Iterator[bytes]:
    """The texts with one mark between pieces, in blocks that end with a piece."""
    waiting, size = [], 0
    for text in texts:
        data = text.lower().translate(_PIECES)
        start = 0
        while len(data) - start > BLOCK:
            end = data.find(b",", start + BLOCK)
            if end < 0:
                break
            yield data[start:end]
            start = end
        waiting.append(data[start:])
        size += len(waiting[-1])
        if size > BLOCK:
            yield b",".join(waiting)
            waiting, size = [], 0
    yield b",".join(waiting)


def count_runs(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """The distinct runs that start at the words of a block, and how often they occur.

    Words are joined by spaces. Runs are cut short by the end of their piece; the
    missing words are empty.
    """
    numbers = _Numbers({b",": 0})
    tokens = (data + b"," * LENGTH).replace(b",", b" , ").split()
    words = np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens))
    del tokens
    starts = np.flatnonzero(words)
    codes, inside, levels = words[starts], np.ones(len(starts), bool), []
    for i in range(1, LENGTH):
        following = words[starts + i]
        inside &= following > 0
        known, codes = np.unique(codes, return_inverse=True)
        levels.append(known)
        codes = codes * len(numbers) + following * inside
    codes, counts = np.unique(codes, return_counts=True)
    spelled = pa.array([b"", *list(numbers)[1:]], pa.binary()).cast(pa.string())
    columns = []
    for known in reversed(levels):
        codes, word = np.divmod(codes, len(numbers))
        columns.append(spelled.take(pa.array(word)))
        codes = known[codes]
    columns.append(spelled.take(pa.array(codes)))
    return pc.binary_join_element_wise(*reversed(columns), " "), counts


def longest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for data in blocks_of(bytes(text.as_buffer()) for text in texts):
                runs, counts = count_runs(data)
                columns = [pa.repeat(lang, len(counts)), runs, pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])


def add_up(runs: pa.Table, least: int, busy: pa.Array) -> Iterator[pa.RecordBatch]:
    """Counts of phrases from all runs that start with some pairs of words.

    They are complete here, so only frequent ones are returned. Of the ``busy``
    pairs, single words and the language itself (an empty phrase), these are parts
    of the counts.
    """
    words = pc.list_flatten(pc.split_pattern(runs["run"], " ")).combine_chunks()
    places = np.arange(0, len(words), LENGTH)
    names = [f"word{i}" for i in range(LENGTH)]
    columns = [words.take(pa.array(places + i)) for i in range(LENGTH)]
    sums = pa.table([runs["lang"], *columns, runs["n"]], ["lang", *names, "n"])
    for size in range(LENGTH, -1, -1):
        keys = ["lang", *names[:size]]
        sums = sums.group_by(keys, use_threads=False).aggregate([("n", "sum")])
        sums = sums.rename_columns([*keys, "n"])
        found = sums.filter(pc.not_equal(sums[keys[-1]], "")) if size else sums
        if size > 1:
            wanted = pc.greater_equal(found["n"], least)
            if size == 2:
                pairs = pc.binary_join_element_wise(*(found[key] for key in keys), " ")
                wanted = pc.or_(wanted, pc.is_in(pairs, busy))
            found = found.filter(wanted)
        phrase = (
            pc.binary_join_element_wise(*(found[key] for key in keys[1:]), " ")
            if size
            else pa.chunked_array([pa.repeat("", len(found))])
        )
        table = pa.table([found["lang"], phrase, found["n"]], ["lang", "phrase", "n"])
        yield from table.combine_chunks().to_batches()


def busy_pairs(texts: DataFrame) -> list[str]:
    """Language and first two words of a large share of all runs, at most 1 / ``BUSY``."""
    counts = bounded_sample(texts, "doc_id", SAMPLE).mapInArrow(longest_runs, RUNS)
    counts = counts.groupBy(F.expr(FIRST_PAIR).alias("pair")).agg(F.sum("n").alias("n"))
    largest = counts.orderBy(F.desc("n")).limit(int(1 / BUSY)).collect()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row.pair for row in largest if row.n >= BUSY * total]


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``LENGTH`` words that occur ``least`` times.

    The empty phrase has the number of words of the language.
    """
    texts = docs.select(
        "doc_id", F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )
    busy = busy_pairs(texts)

    def flows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size < ROWS:
                continue
            runs = pa.Table.from_batches(waiting)
            last = pc.equal(runs["start"], runs["start"][-1])  # more of these may follow
            if not pc.all(last).as_py():
                yield from add_up(runs.filter(pc.invert(last)), least, pa.array(busy, pa.string()))
            rest = runs.filter(last).group_by(runs.column_names[:-1], use_threads=False)
            rest = rest.aggregate([("n", "sum")]).rename_columns(runs.column_names)
            waiting, size = rest.combine_chunks().to_batches(), 0
        if waiting:
            yield from add_up(pa.Table.from_batches(waiting), least, pa.array(busy, pa.string()))

    node = F.substring_index("run", " ", LENGTH - 1)
    pair = F.expr(FIRST_PAIR)
    start = F.xxhash64(pair, F.when(pair.isin(busy), node))
    return (
        texts.mapInArrow(longest_runs, RUNS)
        .repartition(start)
        .select(start.alias("start"), "lang", "run", "n")
        .sortWithinPartitions("start")
        .mapInArrow(flows, "lang string, phrase string, n long")
        .groupBy("lang", "phrase")
        .agg(F.sum("n").alias("n"))
        .filter((F.col("n") >= least) | (F.col("phrase") == ""))
    )


def words_between(phrase: str | Column, start: Column | int, count: Column | int) -> Column:
    """``count`` words of a phrase, from the word ``start`` (counted from 1)."""
    return F.array_join(F.slice(F.split(phrase, " "), start, count), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language by ``score``, with their ``rank``.

    A phrase occurs ``least`` times or more (``a``). It is left out if a longer one
    that holds it occurs at least ``percent`` times per 100 of its occurrences.
    ``l`` and ``r`` are the counts of the two parts at its weakest cut, and ``n`` is
    the number of words in the language. Equal scores are ordered by ``a``
    (descending), then by phrase.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    counts = stage(phrase_counts(docs, least), folder, "counts")
    sized = counts.filter("phrase <> ''").withColumn("words", F.size(F.split("phrase", " ")))
    phrases = sized.filter("words > 1").withColumnRenamed("n", "a")

    # One more word is enough: what holds a phrase with two more words also holds one in between.
    shorter = F.array(words_between("phrase", 1, F.col("words") - 1), words_between("phrase", 2, F.col("words") - 1))
    longer = (
        phrases.filter("words > 2")
        .select("lang", F.explode(shorter).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    exact = "decimal(38,0)"
    inner = F.col("longer").cast(exact) * 100 >= F.col("a").cast(exact) * percent
    ends = phrases.join(longer, ["lang", "phrase"], "left").filter(~F.coalesce(inner, F.lit(False)))

    cuts = ends.select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    ).select(
        "lang",
        "phrase",
        "a",
        "cut",
        words_between("phrase", 1, F.col("cut")).alias("left"),
        words_between("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"),
    )
    parts = counts.filter("phrase <> ''")
    scored = (
        cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"])
        .join(parts.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", F.expr(f"(2000000 * cast(a as {exact})) div (cast(l as {exact}) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
