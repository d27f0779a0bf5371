"""Sample corpus sources to target weights and interleave them evenly across the training order.

Each source's documents are reshuffled every epoch and concatenated into a stream. The stream is
truncated at the source's target and split into blocks with a fixed word count. `schedule` assigns
each slot in the training order to a source, and each slot is joined to one of that source's blocks.

A null source is treated as a separate source. Every row counts as a document, including
duplicates. A document with no words has size 0 and is never sampled. The result is deterministic
for a given seed, regardless of input partitioning.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    xxhash64,
)

from closecall.functions.times import floor_div
from closecall.llm.documents import WORD, document_key, to_keyed_rows, text_or_empty
from closecall.llm.schedule import build_source_schedule
from closecall.llm.workers import choose_group_count
from closecall.operators.ordered import (
    SLICE_COLUMN,
    sum_before,
    with_running_aggregates,
)
from closecall.session import cut_lineage

BLOCK_WORDS = 2048
MAX_SOURCES = 1_000_000
DOCUMENTS_PER_BUCKET = 200_000

Weights = Mapping[str | None, float] | Iterable[float]


class MixPlan(NamedTuple):
    """A sampling plan. `serial` is a surrogate document id and the join key between the tables.

    `documents` has `key`, `source`, `size`, `source_size` and the source's `target`. `spans` maps
    word ranges to each `slot`: `n_words` of a document starting at `first_word`, placed at
    `offset` within the block, in the given `epoch` of the source.
    """

    documents: DataFrame
    spans: DataFrame


def compute_capped_targets(
    sizes: Sequence[int],
    weights: Sequence[float],
    total_share: float,
    max_epochs: float,
) -> list[Fraction]:
    """Allocate `total_share` of all words by weight, redistributing any excess over `max_epochs`."""
    targets = [Fraction(0)] * len(sizes)
    remaining_words = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(map(Fraction, weights))
    nonzero_indices = [index for index, weight in enumerate(weights) if weight]
    # Sources reach their cap in ascending order of size-to-weight ratio.
    for index in sorted(
        nonzero_indices, key=lambda index: sizes[index] / Fraction(weights[index])
    ):
        weight = Fraction(weights[index])
        targets[index] = min(
            remaining_words * weight / remaining_weight,
            Fraction(max_epochs) * sizes[index],
        )
        remaining_words -= targets[index]
        remaining_weight -= weight
    return targets


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix that meets each source's target to the nearest word.

    `docs` must also have a `source` column. `weights` is either a mapping from source to weight,
    where missing sources default to 0, or an iterable of weights for the sources in code-point
    order, nulls last. The source table is broadcast, so more than `MAX_SOURCES` sources raise a
    `ValueError`.
    """
    word_count = regexp_count(text_or_empty(), lit(WORD)).cast("long")
    doc_sizes_df = cut_lineage(
        docs.select(
            monotonically_increasing_id().alias("serial"),
            document_key(),
            col("source").cast("string"),
            word_count.alias("size"),
        )
    )
    source_table = _build_source_table(doc_sizes_df, weights, total_share, max_epochs)
    sources = broadcast(docs.sparkSession.createDataFrame(source_table))
    documents = doc_sizes_df.join(sources, col("source").eqNullSafe(col("name")))

    n_blocks = [-(-quota // block_words) for quota in source_table["quota"].to_pylist()]
    max_source_docs = max(source_table["n_documents"].to_pylist(), default=0)
    blocks = _split_into_blocks(
        _assign_stream_offsets(documents, max_source_docs, seed), block_words
    )
    slots = build_source_schedule(docs.sparkSession, n_blocks, seed)
    return MixPlan(
        documents.select("serial", "key", "source", "size", "source_size", "target"),
        blocks.join(slots, ["source_index", "block"]).select(
            "slot",
            "offset",
            "serial",
            "key",
            "source",
            "size",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def count_sampled_words(mix: MixPlan) -> DataFrame:
    """Count the words sampled from each document.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken` (the sampled count) and `source`.
    """
    sampled_counts_df = mix.spans.groupBy("serial").agg(F.sum("n_words").alias("taken"))
    return mix.documents.join(sampled_counts_df, "serial", "left").select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        coalesce("taken", lit(0)).alias("taken"),
        "source",
    )


def apply_mix(docs: DataFrame, mix: MixPlan) -> DataFrame:
    """Return the rows of `docs` unchanged, in training order, once per epoch that samples them.

    At most one document per source is truncated by the target. It is included in full if at least
    half of it is sampled. A document that spans multiple blocks is ordered by its first word.
    """
    sampled_df = (
        mix.spans.groupBy(
            "serial", "epoch", "size", struct("key", "source").alias("identity")
        )
        .agg(
            min_by(struct("slot", "offset"), "first_word").alias("place"),
            F.sum("n_words").alias("n_words"),
        )
        .filter(2 * col("n_words") >= col("size"))
    )
    join_key = struct("key", col("row.source").cast("string").alias("source"))
    deduped_df = (
        to_keyed_rows(docs)
        .select(join_key.alias("identity"), "row")
        .dropDuplicates(["identity"])
    )
    return deduped_df.join(sampled_df, "identity").orderBy("place").select("row.*")


def _build_source_table(
    doc_sizes_df: DataFrame, weights: Weights, total_share: float, max_epochs: float
) -> pa.Table:
    totals = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    sources = totals.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    if isinstance(weights, Mapping):
        weights = [weights.get(source.source, 0) for source in sources]
    weights = [weight for _, weight in zip(sources, weights, strict=False)]
    if len(weights) < len(sources) or min(weights, default=0) < 0:
        raise ValueError(
            f"each of the {len(sources)} sources needs a weight of 0 or more"
        )

    sizes = [source.words for source in sources]
    targets = compute_capped_targets(sizes, weights, total_share, max_epochs)
    return pa.table(
        {
            "source_index": pa.array(range(len(sources)), pa.int64()),
            "name": pa.array([source.source for source in sources], pa.string()),
            "n_documents": pa.array([source.rows for source in sources], pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
        }
    )


def _assign_stream_offsets(
    documents: DataFrame, max_source_docs: int, seed: int
) -> DataFrame:
    """Return one row per document and epoch, with `start` and `end` offsets in the source stream.

    The running sum is computed over hash buckets, so no single task has to sort an entire source.
    """
    n_buckets = choose_group_count(
        documents.sparkSession, max_source_docs, DOCUMENTS_PER_BUCKET
    )
    last_epoch = expr("(quota - 1) div source_size")
    doc_epochs_df = (
        documents.filter((col("size") > 0) & (col("quota") > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
        .withColumn(
            SLICE_COLUMN, col("epoch") * n_buckets + pmod("draw", lit(n_buckets))
        )
    )
    offsets_df = with_running_aggregates(
        doc_epochs_df,
        ["source_index"],
        ["draw", "key", "serial"],
        start=sum_before(col("size")),
    )
    return offsets_df.filter(col("start") < col("quota")).withColumn(
        "end", least(col("start") + col("size"), "quota")
    )


def _split_into_blocks(offsets_df: DataFrame, block_words: int) -> DataFrame:
    def get_block_index(word_offset: Column) -> Column:
        return floor_div(word_offset, block_words)

    start = col("start")
    end = col("end")
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    blocks = explode(sequence(get_block_index(start), get_block_index(end - 1)))
    return offsets_df.withColumn("block", blocks).withColumns(
        {
            "offset": span_start - block_start,
            "first_word": span_start - start,
            "n_words": least(end, block_start + block_words) - span_start,
        }
    )
