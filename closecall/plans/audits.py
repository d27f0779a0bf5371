"""Plans that run data quality checks on landed and stored data."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics import audits, listings
from closecall.analytics.search import count_by_status
from closecall.jobs.maintenance import validate_landing
from closecall.jobs.market_sync import read_checkpoint
from closecall.plans.sync import RUN_TIME
from closecall.session import new_work_dir
from closecall.sources.inputs import InputTables
from closecall.sources.pages import decode_candle_pages, landed_bars, scan_market_pages


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed rows that violate each not-null, primary key and foreign key constraint."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "landing-check")
    return validate_landing(
        inputs.market_pages, inputs.candle_pages, inputs.markets, work_dir
    ).counts


def market_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored markets per status, sorted by descending count."""
    return count_by_status(InputTables(spark, data_dir).markets).orderBy("sort_order")


def market_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of market status, result and volume from all landed listings."""
    return listings.build_revision_history(
        scan_market_pages(InputTables(spark, data_dir).market_pages)
    )


def missed_settlements(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Find settlements and corrections outside the incremental sync's lookback window."""
    inputs = InputTables(spark, data_dir)
    lower_bound = read_checkpoint(inputs.metadata).lower_bound(now)
    return listings.find_markets_missed_by_sync(
        scan_market_pages(inputs.market_pages), inputs.markets, lower_bound
    )


def sync_overlap_coverage(
    spark: SparkSession,
    data_dir: str,
    overlap_hours: Sequence[int] = (1, 6, 12, 24, 48, 168),
) -> DataFrame:
    """Compute the fraction of settlements that land within each candidate sync overlap window."""
    listings_df = scan_market_pages(InputTables(spark, data_dir).market_pages)
    return listings.compute_overlap_coverage(listings_df, overlap_hours)


def candle_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with conflicting values across their stored and landed records."""
    inputs = InputTables(spark, data_dir)
    landed_df = landed_bars(decode_candle_pages(inputs.candle_pages))
    return audits.find_conflicting_bars(inputs.candles, landed_df)


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with an invalid period, end timestamp, price, volume or open interest."""
    return audits.audit_candles(InputTables(spark, data_dir).candles)


def market_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored markets with inconsistent results, timestamps, counts or `candles_synced_at`."""
    inputs = InputTables(spark, data_dir)
    return audits.audit_markets(inputs.markets, inputs.candles)


def landing_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and non-empty responses per endpoint and day."""
    inputs = InputTables(spark, data_dir)
    return audits.summarize_page_health(
        {"markets": inputs.market_pages, "candles": inputs.candle_pages}
    )


def cursor_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each pagination cursor chain in the market listings to detect missing pages."""
    return audits.audit_listing_pagination(InputTables(spark, data_dir).market_pages)
