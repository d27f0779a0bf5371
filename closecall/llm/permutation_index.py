"""Build and search one shard of a permutation index (Amato and Savino, 2008) within a task.

Each vector is represented by a permutation: its nearest pivots, sorted by distance. A pivot's
posting list (inverted file) holds the vectors whose permutation contains it, along with its rank
in each. Vectors whose permutation is close to the query's by Spearman's footrule distance tend to
be near the query.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

VECTORS_PER_BATCH = 1024
# Above NumPy's 8,192-element buffer size, a row's summation order depends on the number of rows.
COMPONENTS_PER_SUM = 4096


def shard_schema(element_type: str) -> str:
    """Return the DDL schema of a serialised shard with `float` or `double` vector elements."""
    return (
        f"ids array<long>, id_starts array<long>, vectors array<{element_type}>, "
        "file_starts array<long>, posted_rows binary, posted_places binary"
    )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return float32 unit vectors, rescaling first to avoid overflow when squaring."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).tiny
    )
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return (scaled / np.maximum(norms, np.finfo(float).tiny)).astype(np.float32)


def find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, order_length: int
) -> np.ndarray:
    """Return each vector's `order_length` nearest pivots by cosine similarity, nearest first."""
    permutations = np.empty((len(vectors), order_length), np.int32)
    for start in range(0, len(vectors), VECTORS_PER_BATCH):
        batch = slice(start, start + VECTORS_PER_BATCH)
        distances = -normalise_vectors(vectors[batch]) @ pivots.T
        nearest = np.argpartition(distances, order_length - 1, axis=1)[:, :order_length]
        sort_order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations[batch] = np.take_along_axis(nearest, sort_order, axis=1)
    return permutations


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products row by row, avoiding BLAS so equal vectors get identical scores."""
    chunks = (
        slice(i, i + COMPONENTS_PER_SUM)
        for i in range(0, len(query), COMPONENTS_PER_SUM)
    )
    return sum(
        np.einsum("ij,j->i", vectors[:, chunk], query[chunk]) for chunk in chunks
    )


def top_k_indices(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top `k` scores, highest first, breaking ties by the smaller id."""
    candidates = np.arange(len(ids))
    if len(ids) > k:
        candidates = np.flatnonzero(~(scores < np.partition(scores, -k)[-k]))
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


class Shard(NamedTuple):
    """Deduplicated vectors, with their ids and the pivots' posting lists stored as flat arrays.

    Equal vectors share one row. Its ids are sorted ascending and begin at its `id_starts` offset.
    """

    ids: np.ndarray
    id_starts: np.ndarray
    vectors: np.ndarray
    file_starts: np.ndarray
    posted_rows: np.ndarray
    posted_places: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, order_length: int
    ) -> Self:
        row_by_vector = {}
        # Adding zero normalises -0.0 to 0.0, so both have the same byte representation.
        row_indices = [
            row_by_vector.setdefault(vector.tobytes(), len(row_by_vector))
            for vector in vectors + 0.0
        ]
        sort_order = np.lexsort((ids, row_indices))
        id_starts = np.append(0, np.cumsum(np.bincount(row_indices)))
        unique_vectors = vectors[sort_order[id_starts[:-1]]]
        pivot_indices = find_nearest_pivots(
            unique_vectors, pivots, order_length
        ).ravel()
        rows, ranks = np.divmod(np.argsort(pivot_indices, kind="stable"), order_length)
        posting_offsets = np.append(
            0, np.cumsum(np.bincount(pivot_indices, minlength=len(pivots)))
        )
        return cls(
            ids[sort_order], id_starts, unique_vectors, posting_offsets, rows, ranks
        )

    def to_row(self, element_type: str) -> pa.Table:
        """Serialise to one `shard_schema` row, using the smallest integer type for postings."""
        vectors = pa.array(self.vectors.ravel()).cast(element_type)
        list_columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (self.ids, self.id_starts, vectors, self.file_starts)
        ]
        postings = [
            pa.array([values.astype(np.min_scalar_type(values.max())).tobytes()])
            for values in (self.posted_rows, self.posted_places)
        ]
        return pa.table(list_columns + postings, self._fields)

    @classmethod
    def from_row(cls, row: pa.Table) -> Self:
        *list_scalars, rows, ranks = (row[name][0] for name in cls._fields)
        ids, id_starts, vectors, posting_offsets = (
            scalar.values.to_numpy() for scalar in list_scalars
        )
        postings = (
            np.frombuffer(packed, f"u{len(packed) // posting_offsets[-1]}")
            for packed in (rows.as_py(), ranks.as_py())
        )
        vectors = vectors.astype(float).reshape(len(id_starts) - 1, -1)
        return cls(ids, id_starts, vectors, posting_offsets, *postings)

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance to `permutation`, ranking missing pivots last.

        Permutations with no pivot in common are at the maximum distance, and each shared pivot
        reduces it. Only the posting lists of the pivots in `permutation` therefore need to be read.
        """
        length = len(permutation)
        starts = self.file_starts[permutation]
        stops = self.file_starts[permutation + 1]
        posting_slices = list(map(slice, starts.tolist(), stops.tolist()))
        rows = np.concatenate([self.posted_rows[span] for span in posting_slices])
        ranks = np.concatenate([self.posted_places[span] for span in posting_slices])
        query_ranks = np.repeat(
            np.arange(length, dtype=np.min_scalar_type(length)), stops - starts
        )
        reduction = 2 * np.bincount(
            rows, length - np.maximum(ranks, query_ranks), len(self.vectors)
        )
        max_distance = length * (length + 1)
        return (max_distance - reduction).astype(np.min_scalar_type(max_distance))

    def search(
        self,
        query: np.ndarray,
        permutation: np.ndarray,
        query_id: int,
        k: int,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact inner products of the approximate top `k`, excluding `query_id`.

        Candidates are reranked in footrule order, in batches that double the total reranked. There
        is no candidate limit: the search continues until a batch replaces at most a `tolerance`
        fraction of the top `k`. Equal vectors count once, both in a batch and in the running top
        `k`, so duplicates cannot trigger early stopping.
        """
        ids, id_starts = self.ids, self.id_starts
        for self_index in np.flatnonzero(ids == query_id):
            ids = np.delete(ids, self_index)
            id_starts = id_starts - (id_starts > self_index)
        n_ids = np.diff(id_starts)
        candidates = np.argsort(self.footrule_distances(permutation), kind="stable")
        candidates = candidates[n_ids[candidates] > 0]
        rows, scores = candidates[:0], np.zeros(0)
        start, stop = 0, 8 * k + len(permutation)
        while start < len(candidates):
            batch = candidates[start:stop]
            n_previous = len(rows)
            rows = np.append(rows, batch)
            scores = np.append(
                scores, inner_products(self.vectors.take(batch, axis=0), query)
            )
            top_k = top_k_indices(ids[id_starts[rows]], scores, k)
            rows, scores = rows[top_k], scores[top_k]
            if np.count_nonzero(top_k >= n_previous) <= tolerance * k:
                break
            start, stop = stop, 2 * stop

        counts = np.minimum(n_ids[rows], k)
        offsets = np.repeat(id_starts[rows] - (np.cumsum(counts) - counts), counts)
        candidate_ids = ids[offsets + np.arange(len(offsets))]
        scores = np.repeat(scores, counts)
        top_k = top_k_indices(candidate_ids, scores, k)
        return candidate_ids[top_k], scores[top_k]
