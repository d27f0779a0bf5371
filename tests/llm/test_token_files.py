"""Test token files for lossless round trips and parity with whole-text `tokenizers` output."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from closecall.llm import pfor, queries
from closecall.llm.pieces import PieceCache
from closecall.llm.token_files import (
    read_token_manifest,
    read_token_files,
    write_token_files,
)
from closecall.llm.token_format import TokenFileReader, TokenFileWriter
from closecall.llm.tokenizing import TextTokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    id_order,
    generate_text,
    read_sample_rows,
)

EDGE_CASE_TEXTS = st.lists(
    st.sampled_from([*" \n\t\u00a0\u3000.,'sAΣ1é\u0301\u0338=", "<|endoftext|>"])
    | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.get_tokenizer_path(queries.WORD_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def by_word(tokenizer_path) -> TextTokenizer:
    return TextTokenizer.from_file(tokenizer_path, by_word=True)


@pytest.fixture(scope="module")
def whole_text_ids(tokenizer_path):
    reference_tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(deadline=None)
@given(st.integers(0, 32), st.integers(0, 32), st.floats(0, 0.6), st.floats(0, 100))
def test_blocks_round_trip(base_bits, outlier_bits, outlier_fraction, percentile):
    rng = np.random.default_rng(0)
    bits = np.where(
        rng.random(3 * pfor.BLOCK_SIZE) < outlier_fraction, outlier_bits, base_bits
    )
    values = rng.integers(0, 2**bits, dtype=np.uint32)
    assert (pfor.decode_blocks(*pfor.encode_blocks(values, percentile)) == values).all()


def test_outliers_are_patched_without_increasing_bit_width():
    values = 1_000_000 + np.arange(pfor.BLOCK_SIZE) % 8
    values[[3, 200]] = 2**32 - 1
    index, content = pfor.encode_blocks(values)
    assert index.tolist() == [(0, 1_000_000, 3, 2, 4)]
    assert len(content) == 3 * pfor.BLOCK_SIZE // 8 + 2 * 5


def test_reader_supports_arbitrary_ranges():
    ids = np.random.default_rng(1).zipf(1.3, 300_001).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink)
    writer.append(pa.array([7, None]), np.array([100, 1]), ids[:101])
    writer.append(pa.array([9]), np.array([299_900]), ids[101:])
    assert writer.finish() == (3, len(ids))
    content = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    for start, stop in [
        (0, len(ids)),
        (5, 5),
        (255, 257),
        (256, 512),
        (299_990, len(ids)),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(EDGE_CASE_TEXTS, max_size=4))
def test_per_word_encoding_matches_whole_text_encoding(by_word, whole_text_ids, texts):
    assert by_word(pa.array(texts, pa.string())).to_pylist() == list(
        map(whole_text_ids, texts)
    )


def test_per_word_caching_rejects_tokenizer_with_multi_word_tokens(tmp_path):
    path = str(tmp_path / "phrases.json")
    Tokenizer(models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])).save(path)
    assert TextTokenizer.from_file(path)(pa.array([b"f f"])).to_pylist() == [[2, 0]]
    with pytest.raises(ValueError, match="span words"):
        TextTokenizer.from_file(path, by_word=True)


def test_full_cache_evicts_entries_and_returns_correct_values():
    cache = PieceCache(
        lambda words: pa.array(map(len, words), pa.int64()), max_bytes=2000
    )
    rng = random.Random(3)
    for _ in range(20):
        words = generate_text(rng, 300).split()
        assert cache.values(pa.array(words, pa.large_binary())).to_pylist() == [
            *map(len, words)
        ]
        assert cache.nbytes <= 2000


def test_edge_case_documents_round_trip_in_order(
    spark, tmp_path, by_word, whole_text_ids, several_partitions
):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, doc_id)) for doc_id in range(200)
    ] + EDGE_CASE_ROWS
    output_dir = str(tmp_path / "token files [1]")
    write_token_files(documents(spark, rows), output_dir, by_word, end_id=2)
    assert read_token_manifest(spark, output_dir).count() > 1

    results = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in results] == sorted(
        (row[0] for row in rows), key=id_order
    )
    lengths = [len(row.ids) // 4 for row in results]
    assert [row.start for row in results] == (np.cumsum(lengths) - lengths).tolist()
    actual = [(row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in results]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *whole_text_ids(text), 2) for doc_id, text in rows
    )


def test_large_partition_rolls_over_to_multiple_files(
    spark, tmp_path, by_word, whole_text_ids, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [(doc_id, f"a b {letter}") for doc_id, letter in enumerate("cdefghijklm")]
    output_dir = str(tmp_path / "out")
    write_token_files(
        documents(spark, rows), output_dir, by_word, end_id=2, tokens_per_file=16
    )

    files = sorted(
        read_token_manifest(spark, output_dir).select("start", "n_documents").collect()
    )
    assert files == [(0, 4), (16, 4), (32, 3)]
    results = read_token_files(spark, output_dir).collect()
    actual = [
        (row.doc_id, row.start, *np.frombuffer(row.ids, "<u4").tolist())
        for row in results
    ]
    assert sorted(actual) == [
        (doc_id, 4 * doc_id, *whole_text_ids(text), 2) for doc_id, text in rows
    ]


def test_orphan_file_from_failed_task_attempt_is_ignored(spark, tmp_path, by_word):
    write_token_files(
        documents(spark, [(1, "a")]), str(tmp_path / "out"), by_word, end_id=2
    )
    # Simulate the partial file a task leaves behind when its executor is lost.
    (tmp_path / "out" / "tokens-000000-lost.pfor").write_bytes(b"cut off")
    assert read_token_files(spark, str(tmp_path / "out")).count() == 1


def test_empty_table(spark, tmp_path, by_word):
    write_token_files(documents(spark, []), str(tmp_path / "out"), by_word, end_id=2)
    assert read_token_files(spark, str(tmp_path / "out")).count() == 0


def test_query_matches_reference_tokenizer(spark, sample_tables, whole_text_ids):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ):
        ids = np.array([*whole_text_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert to_multiset(queries.token_file_digests(spark, sample_tables)) == to_multiset(
        expected
    )
