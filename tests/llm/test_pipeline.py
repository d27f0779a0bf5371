"""Test the corpus pipeline stages on sample tables and synthetic edge-case rows."""

import hashlib

import corpus_pipeline
from closecall.llm import queries
from tests.comparing import get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    to_multiset,
    documents,
    read_sample_rows,
)


def run_all_stages(spark, docs, tables_dir: str, output_dir) -> dict:
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{output_dir}/{name}")
        docs = outputs[name] = spark.read.parquet(f"{output_dir}/{name}")
    return outputs


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    original = " ".join(str(number) for number in range(3000))
    synthetic_rows = [
        (1, original),
        (2, original.replace(" ", "", 1)),
        (3, f"{original} 3000"),
        (4, "stupid pathetic worthless idiot"),
    ]
    docs = documents(spark, synthetic_rows + EDGE_CASE_ROWS)
    *filtered_dfs, encoded_df = run_all_stages(
        spark, docs, get_sample_dir("sf0.01"), tmp_path
    ).values()
    for output in filtered_dfs:
        assert_rows_unchanged(output, docs)

    input_ids, clean_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        to_multiset(df.select("doc_id")) for df in (docs, *filtered_dfs)
    )
    assert input_ids - clean_ids == to_multiset([(4,)])
    assert clean_ids - exact_dedup_ids == to_multiset(
        [(2,), (1000,), (1001,), (None,), (1003,), (1005,)]
    )
    assert exact_dedup_ids - near_dedup_ids == to_multiset([(3,)])
    assert set(mixed_ids) == set(near_dedup_ids) - {(1002,)}
    assert to_multiset(encoded_df.select("doc_id")) == mixed_ids


def test_empty_table(spark, sample_tables, tmp_path):
    outputs = run_all_stages(spark, documents(spark, []), sample_tables, tmp_path)
    assert [output.count() for output in outputs.values()] == [0] * 5


def test_output_token_ids_decode_to_distinct_non_toxic_documents(spark, sample_tables):
    texts = dict(read_sample_rows(sample_tables, "documents", "doc_id", "text"))
    result = corpus_pipeline.run(spark, sample_tables).collect()
    for row in result:
        assert row.n_tokens == len(row.token_ids)
        assert (
            row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
        )

    retained_ids = {row.doc_id for row in result}
    assert (
        len({texts[doc_id] for doc_id in retained_ids})
        == len(retained_ids)
        > len(texts) / 2
    )
    toxic_rows = (
        queries.toxicity_scores(spark, sample_tables).filter("predicted = 1").collect()
    )
    assert toxic_rows and retained_ids.isdisjoint(row.doc_id for row in toxic_rows)
