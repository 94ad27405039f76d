"""SimHash fingerprints of documents, and search within a Hamming radius.

Every run of ``TERM_WORDS`` words is a term. Each bit of a term's hash votes
for or against that bit of the fingerprint, weighted by how often the term
occurs (damped by a logarithm). Texts that share most terms get fingerprints
that differ in few bits.

To find all fingerprints within a radius r, the bits are cut into ``BLOCKS``
blocks. If at most r bits differ, at least ``BLOCKS`` - r blocks are equal, so
there is a table for each choice of so many blocks, and only fingerprints that
agree on a table's blocks are compared.

Defined results: a NULL text is empty; texts without words share the
fingerprint of zeros.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from windward.llm.shingles import mix

BITS, TERM_WORDS = 128, 2
BLOCKS = 8
#: Words whose hashes a worker keeps before it starts afresh.
MEMO_WORDS = 300_000
_SALTS = np.arange(1, BITS // 64 + 1, dtype=np.uint64) << np.uint64(33)


class _Hashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _Hashes()


def simhash(text: str | None) -> bytes:
    words = (text or "").lower().split()
    if not words:
        return bytes(BITS // 8)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    terms = hashes
    for i in range(1, min(TERM_WORDS, len(words))):
        terms = mix(terms[: len(hashes) - i]) + hashes[i:]
    terms, counts = np.unique(terms, return_counts=True)
    weights = 1 + np.log(counts)
    votes = np.zeros(BITS)
    for start in range(0, len(terms), 4096):
        block = mix(terms[start : start + 4096, None] + _SALTS)
        bits = np.unpackbits(block.astype("<u8").view(np.uint8), axis=1)
        votes += weights[start : start + 4096] @ bits
    return np.packbits(votes * 2 > weights.sum()).tobytes()


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text in hexadecimal."""
    return pa.array([simhash(t).hex() for t in texts.to_pylist()], pa.string())


def halves(fingerprints: str | Column) -> list[Column]:
    """The 64-bit parts of hexadecimal fingerprints as signed numbers."""
    column = F.col(fingerprints) if isinstance(fingerprints, str) else fingerprints
    numbers = (F.conv(F.substring(column, 1 + i, 16), 16, -10) for i in range(0, BITS // 4, 16))
    return [n.cast("long") for n in numbers]


def differing_bits(a: str | Column, b: str | Column) -> Column:
    return sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(halves(a), halves(b)))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated cosine of the two texts' terms, 0 to 1."""
    return F.greatest(F.cos(differing_bits(a, b) * (np.pi / BITS)), F.lit(0.0))


def within_radius(fingerprints: DataFrame, radius: int) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct fingerprints at most ``radius`` bits apart.

    ``fingerprints`` has the column ``fingerprint``; repeats count once, so a
    caller joins the pairs with its documents by fingerprint. ``radius`` is
    below ``BLOCKS``.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    width = BITS // 4 // BLOCKS
    distinct = fingerprints.select("fingerprint").filter("fingerprint is not null").distinct()
    tables = [
        F.struct(
            F.lit(t).alias("table"),
            F.concat(*(F.substring("fingerprint", 1 + b * width, width) for b in chosen)).alias("key"),
        )
        for t, chosen in enumerate(combinations(range(BLOCKS), BLOCKS - radius))
    ]
    rows = distinct.select("fingerprint", F.inline(F.array(*tables)))
    return (
        rows.withColumnRenamed("fingerprint", "a")
        .join(rows.withColumnRenamed("fingerprint", "b"), ["table", "key"])
        .filter("a < b")
        .select("a", "b", differing_bits("a", "b").alias("distance"))
        .filter(F.col("distance") <= radius)
        .distinct()
    )
