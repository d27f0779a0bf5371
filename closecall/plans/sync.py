"""Plans that load landed data into tables and that plan and monitor the candle backfill."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from closecall.analytics import backfill
from closecall.functions.literals import create_literal_df
from closecall.functions.times import utc
from closecall.jobs.candle_backfill import backfill_candles
from closecall.jobs.commands import run_command
from closecall.jobs.maintenance import compact_candles, fill_categories
from closecall.jobs.market_sync import (
    load_markets,
    advance_checkpoint,
    read_checkpoint,
    sync_markets,
)
from closecall.jobs.research import repair_gaps
from closecall.jobs.trade_ingest import TradeArchive
from closecall.schemas import CANDLE_PAGES, CANDLESTICKS, MARKET_PAGES
from closecall.session import cut_lineage, new_work_dir
from closecall.sources.inputs import InputTables
from closecall.sources.pages import (
    PAGE_LEVEL_ELEMENT_NO,
    decode_candle_pages,
    drop_unreadable_pages,
    landed_bars,
    scan_market_pages,
)
from closecall.sources.store import Store, create_work_store

# Plans default to a fixed run time so that their results are reproducible.
RUN_TIME = utc("2025-07-01")


def market_sync(
    spark: SparkSession,
    data_dir: str,
    now: datetime = RUN_TIME,
    since: datetime | None = None,
) -> DataFrame:
    """Upsert newly settled markets from the landed pages and return the markets table."""
    inputs = InputTables(spark, data_dir)
    store = create_work_store(spark, base=inputs)
    sync_markets(store, inputs.market_pages, now, since)
    return store.markets.read()


def market_sync_first_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the last 48 hours into an empty store and return the markets table."""
    store = create_work_store(spark)
    sync_markets(store, InputTables(spark, data_dir).market_pages, now)
    return store.markets.read()


def market_sync_restart(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Simulate a sync failing before its checkpoint, rerun it twice and return the attempt log."""
    inputs = InputTables(spark, data_dir)
    store_dir = new_work_dir(spark, "store")
    attempts = []
    for attempt, should_checkpoint in enumerate((False, True, True), start=1):
        store = Store(spark, store_dir, base=inputs)
        load_result = load_markets(store, inputs.market_pages, now)
        if should_checkpoint:
            advance_checkpoint(store, load_result, now)
        checkpoint = read_checkpoint(store.metadata.read())
        attempts.append(
            {
                "attempt": attempt,
                "lower_bound": load_result.lower_bound,
                "n_offered": load_result.n_offered,
                "n_inserted": load_result.n_inserted,
                "n_markets": store.markets.read().count(),
                "checkpoint_value": checkpoint.value,
                "checkpoint_updated": checkpoint.updated,
            }
        )
    schema = """
        attempt int, lower_bound timestamp, n_offered bigint, n_inserted bigint, n_markets bigint,
        checkpoint_value string, checkpoint_updated timestamp
    """
    return create_literal_df(spark, attempts, schema)


def candle_backfill(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Insert the landed bars of all markets ready for backfill and return the candles table."""
    inputs = InputTables(spark, data_dir)
    store = create_work_store(spark, base=inputs)
    backfill_candles(store, inputs.candle_pages, now)
    return store.candles.read()


def candle_backfill_resume(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Simulate an interrupted backfill and two reruns; return sync timestamps and bar counts."""
    inputs = InputTables(spark, data_dir)
    store_dir = new_work_dir(spark, "store")
    for offset_hours, should_mark_synced in enumerate((False, True, True)):
        store = Store(spark, store_dir, base=inputs)
        run_time = now + timedelta(hours=offset_hours)
        backfill_candles(store, inputs.candle_pages, run_time, mark=should_mark_synced)

    def count_bars(candles: DataFrame, count_col: str) -> DataFrame:
        return candles.groupBy("ticker").agg(count("*").alias(count_col))

    return (
        store.markets.read()
        .select("ticker", "candles_synced_at")
        .join(count_bars(inputs.candles, "n_bars_before"), "ticker", "left")
        .join(count_bars(store.candles.read(), "n_bars_after"), "ticker", "left")
        .fillna(0, ["n_bars_before", "n_bars_after"])
    )


def sync_and_score(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the market sync and candle backfill, then return the accuracy report."""
    inputs = InputTables(spark, data_dir)
    *_, report = run_command("all", create_work_store(spark, base=inputs), inputs, now)
    return report


def market_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each landed market listing into a typed row with its rejection reason, if any."""
    scanned = cut_lineage(scan_market_pages(InputTables(spark, data_dir).market_pages))
    create_work_store(spark).set_aside(
        MARKET_PAGES, scanned.filter(col("element_no") == PAGE_LEVEL_ELEMENT_NO)
    )
    return drop_unreadable_pages(scanned)


def candle_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bars of all valid landed pages into typed rows, including duplicates."""
    decoded = cut_lineage(
        decode_candle_pages(InputTables(spark, data_dir).candle_pages)
    )
    create_work_store(spark).set_aside(CANDLE_PAGES, decoded)
    return landed_bars(decoded).select("page_id", *CANDLESTICKS.columns)


def trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trades partitioned by day, and report duplicate, rejected and late rows."""
    archive = TradeArchive(spark, new_work_dir(spark, "trades"))
    return archive.load(InputTables(spark, data_dir).trades)


def categorise_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the series and category columns of the markets table and return them."""
    inputs = InputTables(spark, data_dir)
    store = create_work_store(spark, base=inputs)
    fill_categories(store, inputs.events, inputs.series)
    return store.markets.read().select(
        "ticker", "event_ticker", "series_ticker", "category"
    )


def candle_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the bars partitioned by period and date; return its manifest."""
    return compact_candles(
        InputTables(spark, data_dir).candles, new_work_dir(spark, "candles")
    )


def candle_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored bars plus bars built from trades for gaps in synced markets' lookbacks."""
    inputs = InputTables(spark, data_dir)
    path = new_work_dir(spark, "repaired")
    return repair_gaps(inputs.markets, inputs.candles, inputs.trades, path).history


def backfill_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unsynced finalized markets by descending close time and assign them to batches."""
    unsynced = backfill.get_unsynced_markets(InputTables(spark, data_dir).markets)
    return backfill.assign_batches(unsynced).select(
        "ticker", "close_time", "work_rank", "batch_no"
    )


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan three bar requests per batch, flagging those whose response could exceed the limit."""
    return backfill.plan_requests(InputTables(spark, data_dir).markets)


def backfill_bounded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan bar requests for all pending markets, grouped so no response can exceed the limit."""
    return backfill.plan_bounded_requests(InputTables(spark, data_dir).markets)


def backfill_requested_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed bars within the time range requested for their market's batch."""
    inputs = InputTables(spark, data_dir)
    bars = landed_bars(decode_candle_pages(inputs.candle_pages)).select(
        CANDLESTICKS.columns
    )
    return backfill.match_bars_to_requests(
        bars, backfill.plan_requests(inputs.markets), "batch_no"
    )


def backfill_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending market's periods that lack a valid response, with the failure reason."""
    inputs = InputTables(spark, data_dir)
    return backfill.find_unanswered_requests(
        inputs.markets, decode_candle_pages(inputs.candle_pages)
    )


def backfill_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ready markets, landed bars, running totals and remaining work per backfill batch."""
    inputs = InputTables(spark, data_dir)
    return backfill.summarize_backfill_progress(
        inputs.markets, decode_candle_pages(inputs.candle_pages)
    )


def lookback_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored bars to each market's lookback window, whichever batch fetched them."""
    inputs = InputTables(spark, data_dir)
    return backfill.trim_to_lookback(inputs.candles, inputs.markets)


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price coverage and the longest gap in each synced market's lookback windows."""
    inputs = InputTables(spark, data_dir)
    return backfill.compute_bar_coverage(inputs.markets, inputs.candles)
