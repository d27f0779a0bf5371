"""Approximate nearest neighbour search by inner product, using a sharded permutation index.

Inputs have `vec_id` and `embedding` columns. A row is ignored if its id is null, or if its vector
is null, all zeros, or has a null or non-finite component. Duplicate ids are resolved by keeping the
lexicographically smallest vector. Vectors with fewer dimensions are zero-padded.

Every valid vector is indexed. Vectors are hash-partitioned into shards by id, so duplicate vectors
do not cause skew. Pivot permutations capture only direction, so each shard holds vectors of similar
norm. Each task searches one shard for one block of queries, which bounds its memory use.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    log2,
    pmod,
    rint,
    row_number,
    sequence,
    size,
    xxhash64,
)

from closecall.functions.literals import map_lookup
from closecall.llm import permutation_index
from closecall.llm.documents import prepare_for_document_join
from closecall.llm.permutation_index import (
    Shard,
    top_k_indices,
    inner_products,
    find_nearest_pivots,
)
from closecall.llm.pieces import flatten_lists
from closecall.llm.workers import prepare_workers
from closecall.session import cut_lineage, get_shuffle_partitions

N_PIVOTS = 2048
ORDER_LENGTH = 64
VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096
TOLERANCE = 0.05

# Takes a shard, query ids and query vectors; yields neighbour ids and scores for each query.
ShardSearchFn = Callable[
    [Shard, np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]
]


@dataclass(frozen=True)
class PermutationIndex:
    """The index pivots and a `shards` DataFrame with one row per shard. See `build_index`."""

    pivots: np.ndarray
    order_length: int
    shards: DataFrame
    n_shards: int

    def search(
        self, queries: DataFrame, k: int, tolerance: float = TOLERANCE
    ) -> DataFrame:
        """Return the approximate `k` nearest neighbours of each query.

        The result has `query_id`, a 1-based `rank`, `vec_id` and the exact `score`. A query's own
        id is excluded, and ties are broken by the smaller id. If there are fewer than `k` other
        vectors, all are returned. A lower `tolerance` reranks more candidates; see `Shard.search`.
        """
        pivots = self.pivots
        order_length = self.order_length

        def search_shard(shard: Shard, query_ids: np.ndarray, vectors: np.ndarray):
            permutations = find_nearest_pivots(vectors, pivots, order_length)
            for query_id, vector, permutation in zip(
                query_ids, vectors, permutations, strict=True
            ):
                yield shard.search(vector, permutation, query_id, k, tolerance)

        return self._best_of_all_shards(queries, k, search_shard)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Run an exact, brute-force version of `search`. Intended for a sample of queries."""

        def scan_shard(shard: Shard, query_ids: np.ndarray, vectors: np.ndarray):
            for query_id, vector in zip(query_ids, vectors, strict=True):
                is_candidate = shard.ids != query_id
                scores = np.repeat(
                    inner_products(shard.vectors, vector), np.diff(shard.id_starts)
                )
                candidate_ids = shard.ids[is_candidate]
                scores = scores[is_candidate]
                top_k = top_k_indices(candidate_ids, scores, k)
                yield candidate_ids[top_k], scores[top_k]

        return self._best_of_all_shards(queries, k, scan_shard)

    def recall(self, queries: DataFrame, k: int, tolerance: float = TOLERANCE) -> float:
        """Return the fraction of true neighbours that `search` finds, or 1 if there are none."""
        approx_df = self.search(queries, k, tolerance).select(
            "query_id", "vec_id", "rank"
        )
        exact_df = self.search_exactly(queries, k).select("query_id", "vec_id")
        joined_df = exact_df.join(approx_df, ["query_id", "vec_id"], "left")
        n_found, n_expected = joined_df.agg(F.count("rank"), F.count("*")).first()
        return n_found / n_expected if n_expected else 1.0

    def _best_of_all_shards(
        self, queries: DataFrame, k: int, search_fn: ShardSearchFn
    ) -> DataFrame:
        queries = cut_lineage(_get_valid_vectors(queries))
        n_blocks = queries.count() // QUERIES_PER_BLOCK + 1
        dimension = self.pivots.shape[1]

        def search_block(shard_row: pa.Table, block: pa.Table) -> pa.Table:
            query_ids, hits = block["vec_id"].to_numpy(), []
            if shard_row.num_rows and len(query_ids):
                hits = list(
                    search_fn(
                        Shard.from_row(shard_row),
                        query_ids,
                        _to_matrix(block, dimension),
                    )
                )
            return pa.table(
                {
                    "query_id": np.repeat(
                        query_ids[: len(hits)], [len(hit_ids) for hit_ids, _ in hits]
                    ),
                    "vec_id": np.concatenate(
                        [query_ids[:0], *(hit_ids for hit_ids, _ in hits)]
                    ),
                    "score": np.concatenate([[], *(scores for _, scores in hits)]),
                }
            )

        shards = self.shards.withColumn("block", _explode_range(n_blocks))
        blocks = queries.withColumn("block", pmod(xxhash64("vec_id"), lit(n_blocks)))
        hits = (
            _group_by_shard_and_block(shards)
            .cogroup(
                _group_by_shard_and_block(
                    blocks.withColumn("shard", _explode_range(self.n_shards))
                )
            )
            .applyInArrow(search_block, "query_id long, vec_id long, score double")
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(col("rank") <= k)


def build_index(
    vectors: DataFrame,
    n_pivots: int = N_PIVOTS,
    order_length: int = ORDER_LENGTH,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> PermutationIndex:
    """Index all valid vectors, using a hash-based sample of `n_pivots` of them as pivots."""
    prepare_workers(vectors.sparkSession)
    valid_df = cut_lineage(
        _get_valid_vectors(vectors).withColumn("band", _norm_bucket())
    )
    bucket_stats = (
        valid_df.groupBy("band").agg(F.count("*"), F.max(size("embedding"))).collect()
    )
    dimension = max((max_dimension for _, _, max_dimension in bucket_stats), default=1)
    sample = (
        valid_df.orderBy(xxhash64(lit("pivot"), "vec_id")).limit(n_pivots).toArrow()
    )
    pivots = np.unique(
        permutation_index.normalise_vectors(_to_matrix(sample, dimension)), axis=0
    )
    order_length = min(order_length, len(pivots))

    shard_ranges, n_shards = {}, 0
    for bucket, n_vectors, _ in sorted(bucket_stats):
        shard_ranges[bucket] = {
            "first": n_shards,
            "count": -(-n_vectors // vectors_per_shard),
        }
        n_shards += shard_ranges[bucket]["count"]
    shard_range = map_lookup(shard_ranges, "band", "struct<first: long, count: long>")
    element_type = _element_type(vectors)

    def build_shard(shard_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        matrix = _to_matrix(rows, dimension)
        shard = Shard.build(ids, matrix, pivots, order_length)
        return shard.to_row(element_type).append_column("shard", pa.array(shard_key))

    shards = (
        valid_df.withColumn(
            "shard",
            shard_range["first"] + pmod(xxhash64("vec_id"), shard_range["count"]),
        )
        .groupBy("shard")
        .applyInArrow(
            build_shard, f"{permutation_index.shard_schema(element_type)}, shard long"
        )
    )
    return PermutationIndex(pivots, order_length, cut_lineage(shards), max(n_shards, 1))


def _element_type(vectors: DataFrame) -> str:
    """Return the storage type. Floats are stored and shuffled as is, and upcast only in tasks."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    return "float" if is_float32 else "double"


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, shuffling only the vectors with duplicate ids."""
    typed_df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast(f"array<{_element_type(vectors)}>"),
    ).filter(col("vec_id").isNotNull())
    duplicate_ids = prepare_for_document_join(
        typed_df.groupBy("vec_id").count().filter(col("count") > 1).select("vec_id")
    )
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = typed_df.filter(is_finite & is_nonzero)
    duplicates_df = valid_df.join(duplicate_ids, "vec_id", "left_semi")
    deduped_df = duplicates_df.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return valid_df.join(duplicate_ids, "vec_id", "left_anti").union(deduped_df)


def _norm_bucket() -> Column:
    """Return the rounded log2 of the squared norm. Doubles allow about 2,100 distinct buckets."""
    values = col("embedding").cast("array<double>")
    squared_norm = aggregate(values, lit(0.0), lambda acc, x: acc + x * x)
    return coalesce(rint(log2(squared_norm)).try_cast("int"), lit(0))


def _group_by_shard_and_block(df: DataFrame) -> GroupedData:
    """Group with a fixed partition count so AQE won't coalesce these small, CPU-heavy groups."""
    group_cols = ["shard", "block"]
    return df.repartition(get_shuffle_partitions(df.sparkSession), *group_cols).groupBy(
        *group_cols
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1).cast("long")))


def _to_matrix(rows: pa.Table, dimension: int) -> np.ndarray:
    """Convert embeddings to a matrix, zero-padded or truncated to `dimension` columns.

    Truncation is safe because the extra components would only be multiplied by zeros.
    """
    values, offsets = flatten_lists(rows["embedding"].combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.to_numpy()
    return matrix[:, :dimension]
