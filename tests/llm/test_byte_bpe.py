"""Tests for byte-level BPE, checked against tiktoken and a naive quadratic merge."""

import hashlib
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from closecall.llm import queries
from closecall.llm.byte_bpe import (
    SPLIT_PATTERN,
    BatchCodec,
    ByteBpeTokenizer,
    parse_ranks,
)
from closecall.llm.rank_queue import PairMerger, RankQueue
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, read_sample_rows

WHITESPACE_CHARS = " \n\t\r\x0b\x0c\x1c\x85\u00a0\u1680\u2003\u2028\u202f\u205f\u3000"
EDGE_CASE_TEXTS = st.text(
    st.sampled_from(WHITESPACE_CHARS + "  ..,,'stAé1…")
    | st.characters(exclude_categories=["Cs"])
)


@pytest.fixture(scope="module")
def rank_file() -> str:
    return queries.get_tokenizer_path(queries.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(rank_file) -> BatchCodec:
    return BatchCodec(parse_ranks(Path(rank_file).read_bytes()))


@pytest.fixture(scope="module")
def library(rank_file) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(rank_file).read_bytes())
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def naive_bpe_merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = [parts[i] + parts[i + 1] for i in range(len(parts) - 1)]
        candidates = [(ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks]
        if not candidates:
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [pairs[i]]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1999), st.integers(0, 9))))
def test_queue_orders_by_rank_then_position(entries):
    queue = RankQueue(2000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_merge_matches_naive_bpe_for_any_rank_order(tokens, piece):
    ranks = {
        token.encode(): 100 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    assert PairMerger(ranks).merge(piece.encode()) == naive_bpe_merge(
        piece.encode(), ranks
    )


@settings(deadline=None, max_examples=500)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(library.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_letter_and_digit_classes_match_tiktoken(codec, library):
    # An apostrophe starts a contraction only after a letter, a digit or whitespace.
    code_points = [code for code in range(0, 0x40000, 5) if not 0xD800 <= code < 0xE000]
    texts = [f"{chr(code)}'s" for code in code_points]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


@pytest.mark.parametrize("letters", ["a", "etaoin", "日本語", " \n"])
def test_very_long_pre_token_matches_tiktoken(codec, library, letters):
    text = "".join(random.Random(5).choices(letters, k=40_000))
    assert codec.encode(pa.array([text])).to_pylist() == [library.encode_ordinary(text)]


def test_edge_case_documents(spark, rank_file, library):
    tokenizer = ByteBpeTokenizer(spark, rank_file)
    encoded_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "ids", tokenizer.encode("text")
    )
    actual = encoded_df.select("doc_id", tokenizer.decode("ids"), "ids").collect()
    assert to_multiset(
        (doc_id, bytes(text), *ids) for doc_id, text, ids in actual
    ) == to_multiset(
        (doc_id, (text or "").encode(), *library.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert documents(spark, []).select(tokenizer.round_trip("text")).collect() == []


def test_unknown_ids_decode_to_null(codec):
    ids = pa.array([None, [], [64], [64, -1], [10**6], [None]], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [b"", b"", b"a", None, None, None]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        parse_ranks(b"YQ== 0\n")


def test_query_matches_tiktoken(spark, sample_tables, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(text or ""),
            )
        )
    assert to_multiset(queries.bpe_round_trip(spark, sample_tables)) == to_multiset(
        expected
    )
