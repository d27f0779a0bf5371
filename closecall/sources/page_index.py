"""An index with one summary row per raw page, so that a sync decodes only the pages it needs.

A page is indexed the first time a sync sees it, regardless of when it was fetched. Later runs
decode unindexed pages and pages whose summary shows that they are relevant. Pages are never skipped
for any other reason, so the result is the same as decoding every page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    floor,
    isnull,
    lit,
    log2,
    split,
    struct,
    transform,
    when,
)

from closecall.functions.conditions import any_of
from closecall.operators.joins import broadcast_if_small
from closecall.operators.merge import anti_join, semi_join
from closecall.session import cut_lineage
from closecall.sources.tables import Table

MARKET_PAGE_SUMMARY_SCHEMA = "page_id bigint, newest_settlement timestamp"
CANDLE_PAGE_SUMMARY_SCHEMA = """
    page_id bigint, period_interval int, answered array<string>,
    entries array<struct<ticker string, n_bars int>>
"""


def filter_pages_by_id(pages_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the pages whose `page_id` is in `ids_df`, using range filters to prune the scan."""
    ids_df = cut_lineage(ids_df.select("page_id"))
    n_ids, max_id = ids_df.agg(count("*"), F.max("page_id")).first()
    if not n_ids:
        return pages_df.limit(0)
    # Bucket IDs by log2 of their age (at most 65 ranges), so that one old page does not force a
    # scan of every later page.
    age_bucket = floor(log2(max_id - col("page_id").cast("double") + 1))
    ranges = (
        ids_df.groupBy(age_bucket).agg(F.min("page_id"), F.max("page_id")).collect()
    )
    in_range = any_of(
        *[col("page_id").between(lower, upper) for _, lower, upper in ranges]
    )
    return semi_join(
        pages_df.filter(in_range), broadcast_if_small(ids_df, n_ids), ["page_id"]
    )


def select_pages_to_decode(
    pages_df: DataFrame, index: Table, again: Column | None = None
) -> DataFrame:
    """Return unindexed pages and pages whose summary matches the reprocessing condition `again`."""
    if not index.exists():
        return pages_df
    skipped_df = (
        index.read() if again is None else index.read().filter(~again.eqNullSafe(True))
    )
    return filter_pages_by_id(
        pages_df, anti_join(pages_df.select("page_id"), skipped_df, ["page_id"])
    )


def summarise_market_pages(pages_df: DataFrame, listings_df: DataFrame) -> DataFrame:
    """Return each page's latest settlement time in `listings_df`, or null if it has none."""
    settlements_df = listings_df.select("page_id", "settlement_ts")
    return (
        settlements_df.unionByName(pages_df.select("page_id"), allowMissingColumns=True)
        .groupBy("page_id")
        .agg(F.max("settlement_ts").alias("newest_settlement"))
    )


def summarise_candle_pages(decoded_df: DataFrame) -> DataFrame:
    """Return each page's requested tickers and bar count per entry; null for invalid pages."""

    def summarise_entry(entry: Column) -> Column:
        n_bars = coalesce(array_size(entry["candlesticks"]), lit(0))
        return struct(entry["market_ticker"].alias("ticker"), n_bars.alias("n_bars"))

    is_valid = isnull("problem")
    return decoded_df.select(
        "page_id",
        "period_interval",
        when(is_valid, split("market_tickers", ",")).alias("answered"),
        when(is_valid, transform("content.markets", summarise_entry)).alias("entries"),
    )
