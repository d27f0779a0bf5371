"""Near-duplicate detection with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A-Z lowercased. Each fingerprint bit is a majority vote over
the XXH64 hashes of the word shingles. A text shorter than one shingle is treated as a single
shingle, and null or blank text has fingerprint zero. Documents within a maximum Hamming distance
are linked, and each connected component forms a group. Duplicate rows belong to the same group.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count
from xxhash import xxh64_intdigest

from closecall.llm.components import connected_components
from closecall.llm.documents import (
    document_key,
    prepare_for_document_join,
    to_keyed_rows,
    text_bytes,
)
from closecall.llm.hamming_join import find_hamming_edges
from closecall.llm.workers import prepare_workers
from closecall.operators.joins import prepare_for_skewed_join
from closecall.session import cut_lineage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHINGLES_PER_BATCH = 60_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each input row.

    The fingerprint is a signed long, and `component_id` is the smallest id in the group.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unmodified row per group: the smallest id."""
    keep_flags = prepare_for_document_join(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter(col("component_size") > 1)
        .select("key", (col("key") == col("first")).alias("stays"))
        .distinct()
    )
    rows = to_keyed_rows(docs)
    singletons = rows.join(keep_flags, "key", "left_anti")
    representatives = rows.join(
        keep_flags.filter("stays"), "key", "left_semi"
    ).dropDuplicates(["key"])
    return singletons.union(representatives).select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, n, None) for n in range(width)), strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _fingerprint(shingle_words: int) -> Column:
    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64()
        )

    return simhash(text_bytes()).alias("fingerprint")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its group's minimum key (`first`) and size."""
    prepare_workers(docs.sparkSession)
    fingerprints = cut_lineage(docs.select(document_key(), _fingerprint(shingle_words)))
    roots = connected_components(find_hamming_edges(fingerprints, max_distance))
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    ).withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("key").alias("first"), count("*").alias("component_size")
    )
    return members.join(prepare_for_skewed_join(groups), "root")
