"""Exact deduplication: counting quotient filters find candidates, byte comparison verifies them.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the
text with the most code points, breaking ties by smallest id. Null, empty and blank texts are all
duplicates of each other. Identical rows count as ordinary duplicates, so only one can be kept.

Only candidates are compared. Duplicate groups are partially aggregated before the shuffle, and
adaptive query execution splits skewed joins, so a single group may hold any share of the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from closecall.llm.documents import (
    WHITE_SPACE,
    document_key,
    prepare_for_document_join,
    to_keyed_rows,
    text_or_empty,
)
from closecall.llm.quotient_filter import FILTER_SCHEMA, CountingQuotientFilter
from closecall.llm.workers import choose_group_count, prepare_workers
from closecall.operators.joins import prepare_for_skewed_join
from closecall.session import cut_lineage

# At 30 billion documents, 48 bits give a false positive rate of about 1 in 10,000.
FINGERPRINT_BITS = 48
FINGERPRINTS_PER_SHARD = 1_000_000


def find_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row of `docs`.

    The digest is computed on the text with whitespace removed. Lowering `fingerprint_bits` sends
    more candidates to verification but never changes the result.
    """
    digests = cut_lineage(
        docs.select(document_key(), _normalise_text("text").alias("bytes")).select(
            "key",
            _fingerprint(col("bytes"), fingerprint_bits),
            sha2("bytes", 256).alias("text_sha256"),
        )
    )
    candidate_keys = _find_candidate_keys(digests, fingerprint_bits)
    unique = digests.join(candidate_keys, "key", "left_anti").select(
        "key.doc_id",
        col("key.doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    candidates = docs.select(document_key(), "text").join(
        candidate_keys, "key", "left_semi"
    )
    return unique.unionByName(_verify_duplicate_groups(candidates))


def drop_exact_duplicates(
    docs: DataFrame, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Deduplicate `docs`, returning the retained rows unchanged."""
    fingerprints = docs.select(
        document_key(), _fingerprint(_normalise_text("text"), fingerprint_bits)
    )
    candidate_keys = _find_candidate_keys(cut_lineage(fingerprints), fingerprint_bits)
    rows = to_keyed_rows(docs)
    deduplicated = (
        rows.join(candidate_keys, "key", "left_semi")
        .groupBy(_normalise_text("row.text").alias("bytes"))
        .agg(min_by("row", struct(*_dedup_sort_keys("row.text"))).alias("row"))
    )
    unique = rows.join(candidate_keys, "key", "left_anti")
    return unique.select("row.*").union(deduplicated.select("row.*"))


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return the values of the `fingerprint` column that occur more than once.

    Each partition builds one filter per shard, and each shard's filters are merged in a single
    task. The shard id is the fingerprint modulo the number of shards, which keeps the quotients
    uniformly distributed within a shard.
    """
    spark = prepare_workers(fingerprints.sparkSession)
    n_shards = choose_group_count(spark, fingerprints.count(), FINGERPRINTS_PER_SHARD)

    def merge_shard(filters: pa.Table) -> pa.Table:
        partial_filters = (
            CountingQuotientFilter(**row) for row in filters.drop("shard").to_pylist()
        )
        values, counts = CountingQuotientFilter.merged(partial_filters, bits).entries()
        return pa.table({"fingerprint": values[counts > 1]})

    return (
        fingerprints.select("fingerprint")
        .coalesce(n_shards)
        .mapInArrow(
            partial(_build_filters, n_shards=n_shards, bits=bits),
            f"shard long, {FILTER_SCHEMA}",
        )
        .groupBy("shard")
        .applyInArrow(merge_shard, "fingerprint long")
    )


def _build_filters(
    batches: Iterator[pa.RecordBatch], n_shards: int, bits: int
) -> Iterator[pa.RecordBatch]:
    column = pa.chunked_array([batch["fingerprint"] for batch in batches], pa.int64())
    values, counts = np.unique(column.to_numpy(), return_counts=True)
    if not len(values):
        return
    shard_order = np.argsort(values % n_shards, kind="stable")
    shards, starts = np.unique(values[shard_order] % n_shards, return_index=True)
    rows = []
    for shard, indices in zip(
        shards.tolist(), np.split(shard_order, starts[1:]), strict=True
    ):
        shard_filter = CountingQuotientFilter.from_sorted(
            values[indices], counts[indices], bits
        )
        rows.append({"shard": shard, **shard_filter._asdict()})
    yield pa.RecordBatch.from_pylist(rows)


def _normalise_text(text: str) -> Column:
    return regexp_replace(text_or_empty(text), WHITE_SPACE, "").cast("binary")


def _fingerprint(normalised: Column, bits: int) -> Column:
    if not 1 <= bits <= 63:
        raise ValueError(f"fingerprint_bits must be from 1 to 63, not {bits}")
    return shiftrightunsigned(xxhash64(normalised), 64 - bits).alias("fingerprint")


def _dedup_sort_keys(text: str) -> list[Column]:
    """Return sort keys that rank the row to keep first: longest text, then smallest key."""
    return [(-length(text_or_empty(text))).alias("shortness"), col("key")]


def _find_candidate_keys(fingerprints: DataFrame, bits: int) -> DataFrame:
    duplicate_fingerprints = find_duplicate_fingerprints(fingerprints, bits)
    candidates = fingerprints.join(duplicate_fingerprints, "fingerprint", "left_semi")
    return prepare_for_document_join(candidates.select("key").distinct())


def _verify_duplicate_groups(candidates: DataFrame) -> DataFrame:
    """Group candidates by normalised text and annotate each row with its group's result."""
    # `serial` only breaks ties between identical rows; checkpointing keeps its values stable.
    sort_key = struct(
        *_dedup_sort_keys("text"), monotonically_increasing_id().alias("serial")
    )
    members = cut_lineage(
        candidates.select(
            _normalise_text("text").alias("bytes"), sort_key.alias("standing")
        )
    )
    groups = members.groupBy("bytes").agg(
        F.min("standing").alias("best"),
        count("*").alias("group_size"),
        sha2("bytes", 256).alias("text_sha256"),
    )
    return members.join(prepare_for_skewed_join(groups), "bytes").select(
        "standing.key.doc_id",
        col("best.key.doc_id").alias("keep_id"),
        "group_size",
        (col("standing.serial") == col("best.serial")).alias("kept"),
        "text_sha256",
    )
