"""Fill-in-middle training texts: a document cut in three and reordered.

A model that has to fill a gap sees the text before and after it first. Each
document is cut after two of its units (lines, by default), and its parts are
written in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``), each behind its marker.

Cuts are drawn by unit but needed by character. A Fenwick tree over blocks of
fixed size holds both counts of each block, so a descent in steps of powers of
two finds the block of a cut, and only this block is searched for the boundary.

The draws depend on ``doc_id`` and the seed alone, so a repeated or retried run
makes the same texts.

Defined results: a NULL text is empty. Empty texts, texts that hold one of the
markers, and those beyond ``percent`` stay ``plain``. A NULL id counts as an
empty one. Repeated rows are kept. Other columns of the table are not used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
BLOCK = 4096


class CutFinder:
    """Finds the ends of units in one text, given as UTF-8 bytes.

    A unit ends after a ``separator``; what follows the last one is a unit too.
    """

    def __init__(self, data: np.ndarray, separator: int = ord("\n")):
        self.data, self.separator = data, separator
        self.blocks = -(-len(data) // BLOCK)
        counts = np.zeros((self.blocks + 1, 2), np.int64)
        if len(data):
            starts = np.arange(0, len(data), BLOCK)
            for column, marks in enumerate(self._marks(data)):
                counts[1:, column] = np.add.reduceat(marks, starts, dtype=np.int64)
        sums = counts.cumsum(axis=0)
        ends, self.chars = map(int, sums[-1])
        self.units = ends + bool(len(data) and data[-1] != separator)
        nodes = np.arange(self.blocks + 1)
        self.tree = sums - sums[nodes & (nodes - 1)]

    def _marks(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where units end and where characters start."""
        return data == self.separator, (data & 0xC0) != 0x80

    def chars_until(self, unit: int) -> int:
        """Characters in the first ``unit`` units."""
        if unit <= 0:
            return 0
        at = chars = 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if at + step <= self.blocks and self.tree[at + step, 0] < unit:
                at += step
                unit -= int(self.tree[at, 0])
                chars += int(self.tree[at, 1])
        if at == self.blocks:  # the last unit has no separator
            return chars
        ends, starts = self._marks(self.data[at * BLOCK : (at + 1) * BLOCK])
        end = np.flatnonzero(ends)[unit - 1]
        return chars + int(np.count_nonzero(starts[: end + 1]))


def cut_places(separator: str):
    """A Spark function of text and two draws: units, and characters before each cut."""
    code = ord(separator)

    @F.arrow_udf("struct<n:long,first:long,second:long>")
    def places(texts: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        rows = []
        for text, *draws in zip(texts, a.to_pylist(), b.to_pylist()):
            finder = CutFinder(np.frombuffer(text.as_buffer(), np.uint8), code)
            units = sorted(draw % (finder.units + 1) for draw in draws)
            rows.append((finder.units, *map(finder.chars_until, units)))
        columns = zip(*rows) if rows else [()] * 3
        return pa.StructArray.from_arrays(
            [pa.array(c, pa.int64()) for c in columns], names=["n", "first", "second"]
        )

    return places.asNondeterministic()  # so that the optimiser computes it once


def fill_in_middle(
    docs: DataFrame, separator: str = "\n", seed: int = 7, percent: int = 100, spm_percent: int = 50
) -> DataFrame:
    """``doc_id``, units ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``text`` and ``output``.

    ``separator`` is one ASCII character. Of all documents, ``percent`` are cut,
    and ``spm_percent`` of these have the suffix first.
    """
    if len(separator) != 1 or not separator.isascii():
        raise ValueError("separator must be one ASCII character")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draws = [F.conv(F.substring(F.sha2(key, 256), i, 8), 16, 10).cast("long") for i in (1, 9, 17, 25)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select(
        "doc_id",
        text.alias("text"),
        cut_places(separator)(text, draws[0], draws[1]).alias("cut"),
        *(draw.alias(name) for draw, name in zip(draws[2:], ("kept", "order"))),
    )
    marked = [F.contains("text", F.lit(marker)) for marker in MARKERS]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("kept") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("order") % 100 < spm_percent, "spm").otherwise("psm")
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", second + 1))
    return cut.withColumn("form", form).select(
        "doc_id",
        "cut.n",
        "form",
        F.when(F.col("form") != "plain", first).alias("prefix_chars"),
        F.when(F.col("form") != "plain", second - first).alias("middle_chars"),
        "text",
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("text"))
        .alias("output"),
    )


def restored(output: str | Column, form: str | Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))

    def between(start: str, end: str | None) -> Column:
        rest = F.substring_index(output, start, -1)
        return F.substring_index(rest, end, 1) if end else rest

    middle = between(MIDDLE, None)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def digests(cut: DataFrame) -> DataFrame:
    """The result of ``fill_in_middle`` with digests in place of the texts."""
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
