"""Plans that run a streaming job over all available input and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics.catalogue import categorise
from closecall.plans.sync import RUN_TIME
from closecall.session import new_work_dir
from closecall.sources.inputs import InputTables
from closecall.sources.store import create_work_store
from closecall.streaming.books import BookArchive
from closecall.streaming.feed import (
    FeedArchive,
    FeedGaps,
    LatestQuotes,
    LiveAccuracy,
    PriceJumps,
)
from closecall.streaming.pages import CandleStream, MarketStream
from closecall.streaming.tape import (
    CategoryVolume,
    MinuteBars,
    QuotedTrades,
    TradingBursts,
)


def market_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of listing pages into the markets table and return the table."""
    inputs = InputTables(spark, data_dir)
    return MarketStream(create_work_store(spark, base=inputs)).catch_up(inputs)


def candle_backfill_stream(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Backfill pending markets from the stream of candle pages and return the inserted bars."""
    inputs = InputTables(spark, data_dir)
    return CandleStream(create_work_store(spark, base=inputs), now).catch_up(inputs)


def ticker_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the live feed frames, deduplicated and parsed into typed columns."""
    return FeedArchive(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def orderbook_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid order book price levels, keeping one snapshot per market and capture time."""
    return BookArchive(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and quotes for each market on the live feed."""
    return LatestQuotes(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost feed messages from gaps in each connection's sequence numbers."""
    return FeedGaps(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for price changes of ten cents or more between consecutive updates."""
    return PriceJumps(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_live_brier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores incrementally from the live feed, using mid quotes as forecasts."""
    inputs = InputTables(spark, data_dir)
    job = LiveAccuracy(spark, new_work_dir(spark, "stream"), inputs.markets)
    return job.catch_up(inputs)


def stream_trade_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute bars, excluding late trades."""
    return MinuteBars(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trading activity per category over one-hour windows sliding every 15 minutes."""
    inputs = InputTables(spark, data_dir)
    markets = categorise(inputs.markets, inputs.events, inputs.series)
    job = CategoryVolume(spark, new_work_dir(spark, "stream"), markets)
    return job.catch_up(inputs)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each market's trades into bursts and compute the price change per burst."""
    return TradingBursts(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )


def stream_trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each streamed trade to the most recent quote for its market."""
    return QuotedTrades(spark, new_work_dir(spark, "stream")).catch_up(
        InputTables(spark, data_dir)
    )
