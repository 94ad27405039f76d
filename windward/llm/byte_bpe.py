"""Byte-level BPE encoding and decoding in linear time.

Merging by rank has one result per word, and that result is the only
segmentation in which every two neighbouring tokens are *compatible*: merging
their joined bytes would give the same two tokens again. So a word need not be
merged at all. An Aho-Corasick automaton finds the longest token at every
offset; the encoder takes the longest one that is compatible with its left
neighbour, tries shorter ones where none is, and steps back where all fail.
Offsets that led nowhere are remembered, which keeps the work linear.

The automaton works on strings, so bytes are mapped to Latin-1 characters one
to one. Words, and the compatibility of token pairs, are memoised per Python
worker within fixed limits.

Defined results: a NULL or empty text has no tokens; no special tokens exist,
so their names in a text are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Entries kept per worker before a memo is emptied, and the longest word kept.
MEMO_WORDS, MEMO_PAIRS, MEMO_LENGTH = 200_000, 500_000, 48


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, rank) in order of rank."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class ByteBpe:
    """Encoder and decoder for one vocabulary, given as tokens by rank."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens) if token}
        self.split_words = regex.compile(pattern).findall
        self.parts: dict[int, tuple[int, int]] = {}
        self.automaton = ahocorasick.Automaton()
        self.prefix: dict[int, int] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.compatible_pairs: dict[int, bool] = {}
        for token, rank in self.rank.items():
            if len(token) > 1:
                last = self._last_merge(token)
                if last is None:
                    continue  # no merge order builds it: only a whole word can be it
                self.parts[rank] = last
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        reachable = {tokens[r] for r in self.parts} | {t for t in self.rank if len(t) == 1}
        for token in reachable:
            shorter = next(
                (token[:n] for n in range(len(token) - 1, 0, -1) if token[:n] in reachable), None
            )
            if shorter:
                self.prefix[self.rank[token]] = self.rank[shorter]

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge completes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            ranks = [self.rank.get(a + b) for a, b in zip(parts, parts[1:])]
            known = [r for r in ranks if r is not None]
            if not known:
                return None
            at = ranks.index(min(known))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.rank[parts[0]], self.rank[parts[1]]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes leaves these two tokens apart.

        Merges are undone from the latest to the earliest on both sides of the
        boundary. If at some moment the two pieces that touch it could have
        merged before either was used up, the boundary would not have lasted.
        """
        key = left * len(self.tokens) + right  # smaller than a tuple
        known = self.compatible_pairs.get(key)
        if known is not None:
            return known
        left_used = right_used = len(self.tokens)
        result = True
        while True:
            merged = self.rank.get(self.tokens[left] + self.tokens[right])
            if merged is not None and merged < left_used and merged <= right_used:
                result = False
                break
            left_born = left if left in self.parts else -1
            right_born = right if right in self.parts else -1
            if left_born == right_born == -1:
                break
            if left_born > right_born:
                left_used, left = left, self.parts[left][1]
            else:
                right_used, right = right, self.parts[right][0]
        if len(self.compatible_pairs) >= MEMO_PAIRS:
            self.compatible_pairs.clear()
        self.compatible_pairs[key] = result
        return result

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Token ids of one match of the split pattern."""
        data = word.encode()
        whole = self.rank.get(data)
        if whole is not None:
            return (whole,)
        longest = [0] * len(data)
        for end, token in self.automaton.iter(data.decode("latin-1")):
            longest[end + 1 - len(self.tokens[token])] = token  # later matches are longer
        open_ends = bytearray(b"\x01") * (len(data) + 1)
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(data):
            while token is not None:
                end = at + len(self.tokens[token])
                if open_ends[end] and (not ids or self.compatible(ids[-1], token)):
                    break
                token = self.prefix.get(token)
            if token is None:
                open_ends[at] = 0
                token = ids.pop()
                at -= len(self.tokens[token])
                continue
            ids.append(token)
            at = end
            token = longest[at] if at < len(data) else None
        return tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        memo = self.words
        pieces = []
        for word in self.split_words(text):
            ids = memo.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(word) <= MEMO_LENGTH:
                    if len(memo) >= MEMO_WORDS:
                        memo.clear()
                    memo[word] = ids
            pieces.append(ids)
        return np.fromiter(chain.from_iterable(pieces), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(codec: ByteBpe, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text.

    A batch can hold many megabytes of text and more of ids, so the texts are taken
    out one by one and the ids are kept only once.
    """
    ids, ends = bytearray(), [0]
    for text in texts:
        ids += codec.encode(text.as_py() or "").tobytes()
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(np.array(ends, np.int32), np.frombuffer(ids, np.int32))


def decode_ids(codec: ByteBpe, ids: pa.ListArray) -> pa.BinaryArray:
    """The bytes that each list of token ids stands for, also kept only once."""
    data, ends = bytearray(), [0]
    for row in ids:
        if row.is_valid:
            data += codec.decode(row.values.to_numpy())
        ends.append(len(data))
    buffers = [None, pa.py_buffer(np.array(ends, np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


class Tokenizer:
    """Spark columns that encode texts and decode token ids.

    The driver reads the vocabulary file and broadcasts its tokens. They are as
    many as the file has lines, whatever the corpus holds.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokens = read_ranks(path)
        digest = hashlib.sha256(b"\n".join(map(base64.b64encode, tokens))).hexdigest()
        shared = spark.sparkContext.broadcast(tokens)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return encode_texts(worker_codec(digest, shared), texts)

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            return decode_ids(worker_codec(digest, shared), ids)

        # Marked so that the optimiser computes each once, however often it is used.
        self._encode, self._decode = encode.asNondeterministic(), decode.asNondeterministic()

    def encode(self, text: str | Column) -> Column:
        return self._encode(text)

    def decode(self, ids: str | Column) -> Column:
        return self._decode(ids)


_CODECS: dict[str, ByteBpe] = {}


def worker_codec(digest: str, shared) -> ByteBpe:
    if digest not in _CODECS:
        _CODECS.clear()
        _CODECS[digest] = ByteBpe(shared.value)
    return _CODECS[digest]


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Per document its token count and digests of its ids and decoded bytes."""
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", tokenizer.decode("ids").alias("decoded"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
