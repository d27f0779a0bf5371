"""Keyset (cursor-based) pagination. The sort key must be unique and non-null."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, when

from closecall.functions.times import floor_div, timestamp_literal
from closecall.operators.ordered import with_global_rank

PAGE_SIZE = 1000


def get_page_after(
    df: DataFrame,
    order: Sequence[str],
    cursor: Sequence[Any] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the first `limit` rows after `cursor`, the `order` values of the last row fetched.

    The comparison is expanded column by column to allow predicate pushdown to the file scan.
    """
    if cursor is not None:
        is_after = lit(False)
        for name, value in reversed(list(zip(order, cursor, strict=True))):
            cursor_value = (
                timestamp_literal(value) if isinstance(value, datetime) else lit(value)
            )
            is_after = (col(name) > cursor_value) | (
                (col(name) == cursor_value) & is_after
            )
        df = df.filter(is_after)
    return df if limit is None else df.orderBy(*order).limit(limit)


def build_page_index(
    df: DataFrame, order: Sequence[str], page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build an index of all pages so that they can be fetched in parallel.

    Returns one row per page with `page_no`, `n_rows` and, for each order column, `first_<name>`
    (the first row's value) and `cursor_<name>` (the next page's cursor, null on the last page).
    """
    ranked = with_global_rank(df.select(*order), order, "_rank")
    has_next = F.max("_rank") < F.max("n_ranked")
    page_no = floor_div(col("_rank") - 1, page_size) + 1
    return ranked.groupBy(page_no.alias("page_no")).agg(
        count("*").cast("int").alias("n_rows"),
        *[min_by(name, "_rank").alias(f"first_{name}") for name in order],
        *[
            when(has_next, max_by(name, "_rank")).alias(f"cursor_{name}")
            for name in order
        ],
    )


def with_pagination(df: DataFrame, key: str, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add each row's `page_no` and its page's `next_cursor`.

    The cursor is the last `key` on the page, or null on the last page.
    """
    ranked = with_global_rank(df, [key], "_rank")
    page_window = Window.partitionBy("page_no")
    has_next = col("page_no") * page_size < col("n_ranked")
    return ranked.withColumn(
        "page_no", floor_div(col("_rank") - 1, page_size) + 1
    ).select(
        "page_no",
        *df.columns,
        when(has_next, F.max(key).over(page_window)).alias("next_cursor"),
    )
