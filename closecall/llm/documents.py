"""Column expressions and join helpers shared by all document operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, translate, xxhash64

from closecall.operators.joins import broadcast_if_small
from closecall.session import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Broadcast threshold in rows: about 50 MB of document keys and their per-document results.
MAX_BROADCAST_DECISIONS = 250_000


def text_or_empty(text: str | Column = "text") -> Column:
    return coalesce(text, lit(""))


def text_bytes(text: str | Column = "text") -> Column:
    """Encode text as UTF-8 bytes for a Python worker, treating null as empty."""
    return text_or_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a non-null `key` column that sorts documents by id, nulls last.

    The key distinguishes rows with null or duplicate ids, unless their texts are also equal.
    """
    return struct(
        col("doc_id").isNull().alias("has_no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select `key` and nest all input columns in a `row` struct to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def prepare_for_document_join(
    decisions: DataFrame, aggregate: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Checkpoint narrow per-document results and broadcast them if they are small enough.

    Broadcasting avoids shuffling the document texts. `aggregate` may combine the rows into fewer;
    the broadcast threshold applies to the row count before aggregation.
    """
    decisions = cut_lineage(decisions)
    return broadcast_if_small(
        aggregate(decisions), decisions.count(), MAX_BROADCAST_DECISIONS
    )
