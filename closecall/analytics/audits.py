"""Data quality checks for problems that schema validation does not catch."""

from collections.abc import Mapping
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    nullif,
    regexp_extract,
    try_mod,
    unix_micros,
    when,
)

from closecall.analytics.search import has_status
from closecall.functions.conditions import any_of, explode_matching_labels
from closecall.functions.prices import PAYOUT_CENTS, SIDES
from closecall.functions.times import minutes, utc_date
from closecall.horizons import PERIODS
from closecall.operators.joins import prepare_for_skewed_join
from closecall.operators.reachability import find_reachable
from closecall.schemas import CANDLESTICKS, PRICE_COLUMNS
from closecall.session import cut_lineage
from closecall.sources.pages import HTTP_ERROR, MALFORMED_BODY, with_page_metadata


def audit_candles(candles: DataFrame) -> DataFrame:
    """Return one row per bar and `problem`. Comparisons with a null price are not flagged."""
    min_price = least(*PRICE_COLUMNS)
    max_price = greatest(*PRICE_COLUMNS)
    has_known_period = col("period_interval").isin(*PERIODS)
    grid_offset = try_mod(unix_micros("end_period_ts"), minutes("period_interval"))
    checks = {
        "unknown_period": ~has_known_period,
        "off_grid": has_known_period & (grid_offset != 0),
        "partial_prices": min_price.isNotNull() & any_of(*map(isnull, PRICE_COLUMNS)),
        "price_range": (min_price < 0) | (max_price > PAYOUT_CENTS),
        "price_order": (col("price_high") < max_price) | (col("price_low") > min_price),
        "negative_count": least("volume", "open_interest") < 0,
    }
    return candles.select(
        *CANDLESTICKS.key, explode_matching_labels(checks).alias("problem")
    )


def _has_fp_mismatch(count_col: str) -> Column:
    """True if `<count_col>_fp` is not a plain decimal string whose integer part equals the count.

    The digits are compared as strings to avoid overflow on very large numbers.
    """
    integer_part = regexp_extract(
        f"{count_col}_fp", r"\A0*([1-9][0-9]*|0)(\.[0-9]+)?\z", 1
    )
    return integer_part != col(count_col).cast("string")


def audit_markets(markets: DataFrame, candles: DataFrame) -> DataFrame:
    """Return one row per market and `problem` in its result, timestamps, counts or sync status."""
    tickers_with_bars = (
        candles.select("ticker").distinct().withColumn("has_bars", lit(True))
    )
    lifecycle_times = map(
        col, ("created_time", "open_time", "close_time", "settlement_ts")
    )
    checks = {
        "odd_result": ~col("result").isin(*SIDES),
        "no_result": has_status("settled") & isnull("result"),
        "no_close_time": has_status("settled") & isnull("close_time"),
        "time_order": any_of(
            *[earlier > later for earlier, later in pairwise(lifecycle_times)]
        ),
        "count_text": _has_fp_mismatch("volume") | _has_fp_mismatch("open_interest"),
        "synced_without_bars": isnotnull("candles_synced_at") & isnull("has_bars"),
        "bars_without_mark": isnull("candles_synced_at") & isnotnull("has_bars"),
    }
    joined = markets.join(tickers_with_bars, "ticker", "left")
    return joined.select("ticker", explode_matching_labels(checks).alias("problem"))


def find_conflicting_bars(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Find bar keys with conflicting stored or landed rows, which insert-if-absent would hide."""
    columns = CANDLESTICKS.columns
    all_bars = stored.select(*columns, lit(True).alias("is_stored")).unionByName(
        landed.select(*columns, lit(False).alias("is_stored"))
    )
    versions = all_bars.groupBy(*columns).agg(
        count("*").alias("n_copies"), bool_or("is_stored").alias("is_stored")
    )
    return (
        versions.groupBy(*CANDLESTICKS.key)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_versions"),
            bool_or("is_stored").alias("is_stored"),
            F.min("price_close").alias("min_close"),
            F.max("price_close").alias("max_close"),
        )
        .filter(col("n_versions") > 1)
    )


def summarize_page_health(pages_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Count failed, malformed, empty and non-empty responses per endpoint and UTC day."""
    pages = reduce(
        DataFrame.unionByName,
        [
            df.select(
                lit(endpoint).alias("endpoint"), "fetched_at", "http_status", "body"
            )
            for endpoint, df in pages_by_endpoint.items()
        ],
    )
    problem = col("problem")
    n_entries = col("n_entries")
    return (
        with_page_metadata(pages)
        .groupBy("endpoint", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            count("*").alias("n_pages"),
            count_if(problem == HTTP_ERROR).alias("n_failed"),
            count_if(problem == MALFORMED_BODY).alias("n_malformed"),
            count_if(problem.isNull() & (n_entries == 0)).alias("n_empty"),
            count_if(n_entries > 0).alias("n_filled"),
            F.sum(n_entries).alias("n_entries"),
        )
    )


def audit_listing_pagination(market_pages: DataFrame) -> DataFrame:
    """Follow the cursor chain from each first page and report whether pagination completed.

    Pages requested with the same cursor form one graph node. Each first page, which has no
    cursor, is its own node. Node IDs are prefixed so that cursors and page IDs cannot collide.
    """
    cursor = nullif(col("request_cursor"), lit(""))
    node = coalesce(concat(lit("cursor:"), cursor), concat(lit("page:"), "page_id"))
    next_node = when(col("n_entries") > 0, concat(lit("cursor:"), "next_cursor"))
    edges = cut_lineage(
        with_page_metadata(market_pages)
        .filter(isnull("problem"))
        .groupBy(node.alias("source"), next_node.alias("target"))
        .agg(
            F.max(when(cursor.isNull(), col("page_id"))).alias("first_page_id"),
            count("*").alias("n_pages"),
            F.sum("n_entries").alias("n_elements"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("is_complete", isnull("target"))
    )
    aggregates = [
        F.max("first_page_id").alias("first_page_id"),
        F.sum("n_pages").alias("n_pages"),
        F.sum("n_elements").alias("n_elements"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        bool_or("is_complete").alias("is_complete"),
    ]
    first_pages = edges.filter(isnotnull("first_page_id"))
    reachable = find_reachable(
        edges=edges.filter(isnotnull("target")).select("source", "target"),
        starts=first_pages.select("source", col("source").alias("target")),
    )
    nodes = edges.groupBy(col("source").alias("target")).agg(*aggregates)
    chains = (
        reachable.join(prepare_for_skewed_join(nodes), "target")
        .groupBy("source")
        .agg(*aggregates)
    )
    return chains.drop("source")
