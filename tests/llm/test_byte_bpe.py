import hashlib
import tracemalloc

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from windward.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    Tokenizer,
    decode_ids,
    encode_texts,
    read_ranks,
    token_digests,
    vocabulary_path,
)

CODEC = ByteBpe(read_ranks(vocabulary_path()))
REFERENCE = tiktoken.Encoding(
    "reference", pat_str=SPLIT_PATTERN, mergeable_ranks=CODEC.rank, special_tokens={}
)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("abthe 'sßéи的\n1"), st.text("a", max_size=400)))
def test_tokens_equal_rank_merging_and_decode_back(text):
    ids = CODEC.encode(text)
    assert ids.tolist() == REFERENCE.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode()


def test_digests_of_odd_rows(spark):
    texts = [None, "", "<|endoftext|> twice <|endoftext|>", "a" * 50_000, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_digests(docs, Tokenizer(spark, vocabulary_path())).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        ids = REFERENCE.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_digests(docs, Tokenizer(spark, vocabulary_path())).collect() == []


def test_a_batch_is_held_once():
    texts = pa.array(["short words in a row " * 500, None, ""] * 200)
    encode_texts(CODEC, texts[:3])  # fills the memo of words
    tracemalloc.start()
    ids = encode_texts(CODEC, texts)
    encoding = tracemalloc.get_traced_memory()[1]
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    decoded = decode_ids(CODEC, ids)
    decoding = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert encoding < 1.5 * ids.nbytes
    assert decoding < 1.5 * decoded.nbytes
    assert decoded.to_pylist() == [(text or "").encode() for text in texts.to_pylist()]
