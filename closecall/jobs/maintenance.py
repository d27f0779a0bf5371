"""Store maintenance jobs: category enrichment, bar compaction and landing data validation."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from closecall.analytics.catalogue import categorise
from closecall.functions.times import utc_date
from closecall.operators.integrity import count_violations, offending_rows
from closecall.operators.joins import prepare_for_skewed_join
from closecall.schemas import CANDLESTICKS, MARKETS
from closecall.session import cached
from closecall.sources.pages import (
    decode_candle_pages,
    drop_unreadable_pages,
    landed_bars,
    scan_market_pages,
)
from closecall.sources.store import Store
from closecall.sources.tables import DatePartitioning, Table

log = logging.getLogger(__name__)


def fill_categories(store: Store, events: DataFrame, series: DataFrame) -> None:
    """Overwrite the markets table, enriched with series and category from the catalogue."""
    store.markets.replace(categorise(store.markets.read(), events, series))


def compact_candles(candles: DataFrame, path: str) -> DataFrame:
    """Write all bars to `path`, partitioned by period and UTC date, and return a manifest.

    Small partitions are written as one file and large ones as several evenly sized files. A rerun
    overwrites the previous output.
    """
    table = Table(
        candles.sparkSession,
        path,
        CANDLESTICKS.schema,
        partition_by=["period_interval"],
        split=DatePartitioning("end_period_ts", days=1, column="bar_date"),
        sort_by=["ticker"],
    )
    table.replace(candles)
    return (
        table.read()
        .groupBy("period_interval", utc_date("end_period_ts").alias("bar_date"))
        .agg(
            count("*").alias("n_bars"),
            count("price_close").alias("n_priced"),
            count_distinct("ticker").alias("n_markets"),
            F.sum("volume").alias("volume"),
            F.min("end_period_ts").alias("first_end"),
            F.max("end_period_ts").alias("last_end"),
        )
    )


class LandingValidationResult(NamedTuple):
    """The pass/fail status, violation counts per table and check, and the violating rows."""

    passed: bool
    counts: DataFrame
    offenders: DataFrame


def validate_landing(
    market_pages: DataFrame,
    candle_pages: DataFrame,
    markets: DataFrame,
    output_dir: str,
) -> LandingValidationResult:
    """Validate all landed data against the store's constraints and write results to `output_dir`.

    A bar may reference either a stored or a landed market. The store is not modified.
    """
    spark = markets.sparkSession
    check_ddl = "table_name string, check_name string"
    counts = Table(
        spark, f"{output_dir}/violation_counts", f"{check_ddl}, n_violations bigint"
    )
    violations = Table(
        spark, f"{output_dir}/offending_rows", f"{check_ddl}, record string"
    )
    with (
        cached(drop_unreadable_pages(scan_market_pages(market_pages))) as listings,
        cached(
            landed_bars(decode_candle_pages(candle_pages, keep_incomplete=True))
        ) as bars,
    ):
        tickers = markets.select("ticker").union(listings.select("ticker"))
        known_tickers = prepare_for_skewed_join(tickers.distinct())
        violations.replace(
            offending_rows(listings, MARKETS, ["page_id", "element_no"]).unionByName(
                offending_rows(
                    bars, CANDLESTICKS, ["page_id", "entry_no", "bar_no"], known_tickers
                )
            )
        )
        counts.replace(
            count_violations(listings, MARKETS).unionByName(
                count_violations(bars, CANDLESTICKS, known_tickers)
            )
        )
    passed = counts.read().filter(col("n_violations") > 0).isEmpty()
    log.info("landed rows %s the store's constraints", "pass" if passed else "fail")
    return LandingValidationResult(passed, counts.read(), violations.read())
