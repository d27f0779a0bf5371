"""Test the permutation index against brute-force inner product search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from closecall.llm import neighbours, queries
from closecall.llm.neighbours import build_index
from closecall.llm.permutation_index import (
    Shard,
    normalise_vectors,
    inner_products,
    find_nearest_pivots,
)
from tests.comparing import get_sample_dir
from tests.llm.corpus import read_sample_rows


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def validate_and_compute_recall(
    results: list, ids: list[int], vectors: np.ndarray, k: int
) -> float:
    """Validate ranks and scores, and return recall@k against the exact nearest neighbours."""
    row_by_id = {vec_id: row for row, vec_id in enumerate(ids)}
    hits_by_query = defaultdict(list)
    n_correct = 0
    for hit in sorted(results):
        hits_by_query[hit.query_id].append(hit)
    for query_id, hits in hits_by_query.items():
        scores = (vectors * vectors[row_by_id[query_id]]).sum(axis=1)
        assert [hit.rank for hit in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda hit: (-hit.score, hit.vec_id))
        assert [h.score for h in hits] == pytest.approx(
            [scores[row_by_id[h.vec_id]] for h in hits]
        )
        expected_ids = [
            ids[row] for row in np.lexsort((ids, -scores)) if ids[row] != query_id
        ][:k]
        n_correct += len(set(expected_ids) & {hit.vec_id for hit in hits})
    return n_correct / len(results)


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(50, 4))
    pivots = normalise_vectors(rng.normal(size=(20, 4)))
    permutations = find_nearest_pivots(vectors, pivots, 6).tolist()
    ranks = np.array(
        [
            [perm.index(p) if p in perm else 6 for p in range(20)]
            for perm in permutations
        ]
    )
    shard = Shard.build(np.arange(50), vectors, pivots, 6)
    distances = shard.footrule_distances(np.array(permutations[0]))
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("length", [1, 255, 256, 257])
def test_serialised_shard_postings_do_not_overflow_narrow_dtypes(length):
    rng = np.random.default_rng(19)
    vectors = rng.normal(size=(40, 4))
    pivots = normalise_vectors(rng.normal(size=(300, 4)))
    permutations = find_nearest_pivots(vectors, pivots, length)
    ranks = np.full((40, 300), length)
    np.put_along_axis(ranks, permutations, np.arange(length), axis=1)
    restored_shard = Shard.from_row(
        Shard.build(np.arange(40), vectors, pivots, length).to_row("double")
    )
    distances = restored_shard.footrule_distances(permutations[0])
    assert distances.tolist() == np.abs(ranks - ranks[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("dimension", [1, 3, 17, 64, 769, 10_001])
def test_identical_vectors_score_identically_at_any_row_position(dimension):
    vector, query = np.random.default_rng(20).normal(size=(2, dimension))
    scores = [
        inner_products(np.tile(vector, (n_rows, 1)), query) for n_rows in (1, 2, 7, 300)
    ]
    assert len(set(np.concatenate(scores))) == 1


@pytest.mark.parametrize("spread", [0, 0.5])
def test_recall_across_shards_and_blocks_with_duplicates_and_varying_norms(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(13)
    vectors = normalise_vectors(rng.normal(size=(6000, 24))) * rng.lognormal(
        0, spread, (6000, 1)
    )
    vectors[::3] = vectors[0]
    df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, vectors_per_shard=2500)
    query_df = df.filter("vec_id % 50 = 0")
    results = index.search(query_df, 20).collect()
    assert len(results) == 120 * 20
    recall = validate_and_compute_recall(results, list(range(6000)), vectors, 20)
    assert recall >= 0.95
    assert index.recall(query_df, 20) == pytest.approx(recall)


def test_duplicate_groups_do_not_degrade_recall_of_other_vectors():
    rng = np.random.default_rng(21)
    ids = np.arange(8192)
    vectors = normalise_vectors(rng.normal(size=(8192, 64))).astype(float)
    vectors[::3] = vectors[ids[::3] % 15]
    pivots = np.unique(
        normalise_vectors(rng.permutation(vectors)[: neighbours.N_PIVOTS]), axis=0
    )
    shard = Shard.build(ids, vectors, pivots, neighbours.ORDER_LENGTH)
    query_ids, correct_counts = ids[1::21], []
    permutations = find_nearest_pivots(
        vectors[query_ids], pivots, neighbours.ORDER_LENGTH
    )
    for query_id, permutation in zip(query_ids, permutations, strict=True):
        result_ids, _ = shard.search(
            vectors[query_id], permutation, query_id, 20, neighbours.TOLERANCE
        )
        exact_ranking = np.lexsort((ids, -inner_products(vectors, vectors[query_id])))
        correct_counts.append(
            np.isin(result_ids, exact_ranking[exact_ranking != query_id][:20]).sum()
        )
    assert np.mean(correct_counts) / 20 >= 0.93
    assert min(correct_counts) >= 10


@pytest.mark.parametrize("k", [1, 4, 100])
def test_search_breaks_ties_by_smallest_id_and_excludes_query(k):
    ids = np.arange(60)
    vectors = np.random.default_rng(22).choice([-1.0, 1.0, 2.0], (60, 3))
    pivots = normalise_vectors(np.eye(3))
    shard = Shard.from_row(Shard.build(ids, vectors, pivots, 3).to_row("double"))
    for query_id, permutation in zip(
        ids, find_nearest_pivots(vectors, pivots, 3), strict=True
    ):
        result_ids, scores = shard.search(
            vectors[query_id], permutation, query_id, k, tolerance=-1
        )
        expected = sorted(
            (-vectors[i] @ vectors[query_id], i) for i in ids if i != query_id
        )[:k]
        assert list(zip(-scores, result_ids, strict=True)) == expected


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-3.0]),
    ]
    df = create_embeddings_df(
        spark, [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=10)]
    )
    df = df.selectExpr("*", "'x' AS score", "'x' AS shard", "'x' AS rank")
    result_df = build_index(df).search(df.filter("vec_id = 1 OR vec_id >= 10"), 20)
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 4.0),
        (1, 2, 3, 4.0),
        (1, 3, 4, -3.0),
    ]


def test_float_and_double_embeddings_give_identical_results(spark):
    vectors = np.random.default_rng(16).normal(size=(400, 8)).astype(np.float32)
    vectors[:3] *= np.float32(1e30)
    double_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    float_df = double_df.selectExpr(
        "vec_id", "CAST(embedding AS array<float>) AS embedding"
    )
    float_results, double_results = (
        build_index(df).search(df, 5).collect() for df in (float_df, double_df)
    )
    assert sorted(float_results) == sorted(double_results)


def test_duplicate_ids_keep_smallest_valid_vector(spark, no_broadcasts):
    df = create_embeddings_df(
        spark, [(1, [1.0]), (2, [300.0]), (2, [3.0]), (2, [0.0]), (2, None)]
    )
    result_df = build_index(df).search(df, 5)
    assert sorted(result_df.collect()) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


def test_empty_or_single_vector_inputs_return_no_neighbours(spark):
    empty_df = create_embeddings_df(spark, [])
    single_df = create_embeddings_df(spark, [(0, [1.0, 2.0])])
    for vectors_df, query_df in [
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        assert build_index(vectors_df).search(query_df, 3).collect() == []


def test_query_meets_recall_threshold(spark):
    sample_dir = get_sample_dir("sf0.1")
    ids, vectors = zip(
        *read_sample_rows(sample_dir, "embeddings", "vec_id", "embedding"), strict=True
    )
    results = queries.nearest_neighbours(spark, sample_dir).collect()
    assert {hit.query_id for hit in results} == {
        vec_id for vec_id in ids if vec_id % 20 == 0
    }
    assert validate_and_compute_recall(results, list(ids), np.array(vectors), 20) >= 0.9
