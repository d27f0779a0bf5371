"""Streaming jobs match batch results regardless of batch size, restarts or failures between writes."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from closecall.analytics.backfill import fully_answered
from closecall.schemas import (
    CANDLE_PAGES,
    CANDLESTICKS,
    MARKETS,
    ORDERBOOK_SNAPSHOTS,
    TICKER_FEED,
    TRADES,
)
from closecall.sources.inputs import InputTables
from closecall.sources.store import Store
from closecall.sources.tables import Table
from closecall.streaming.books import BookArchive
from closecall.streaming.feed import FeedArchive, FeedGaps, LiveAccuracy, PriceJumps
from closecall.streaming.launch import STREAM_JOBS
from closecall.streaming.pages import CandleStream
from closecall.streaming.tape import MinuteBars, QuotedTrades, TradingBursts
from tests.building import (
    CLOSE,
    NOW,
    bar,
    before_close,
    make_candle_page,
    make_feed_frame,
    append_input_file,
    make_raw_bar,
    market,
    make_orderbook_snapshot,
    create_df,
    trade,
    values,
)
from tests.comparing import assert_tables_equal, run_sql, load_sql_statements

# Maps each job to the plan whose SQL statement produces its expected result.
PLAN_BY_JOB = {
    "market_stream": "market_sync_stream",
    "candle_stream": "candle_backfill_stream",
    "feed_archive": "ticker_feed_ingest",
    "latest_quotes": "stream_latest_quotes",
    "feed_gaps": "stream_feed_gaps",
    "price_jumps": "stream_price_jumps",
    "live_accuracy": "stream_live_brier",
    "minute_bars": "stream_trade_candles",
    "category_volume": "stream_category_volume",
    "trading_bursts": "stream_trading_bursts",
    "quoted_trades": "stream_trades_with_quotes",
    "book_archive": "orderbook_snapshot_ingest",
}
ORDER_DEPENDENT_JOBS = ("candle_stream",)


def inject_failure_after_first_writes(monkeypatch) -> None:
    """Raise after the first write to each table, to test recovery at every point between writes."""
    original_write = Table._write
    written_paths = set()

    def write_then_fail(self, *args) -> None:
        original_write(self, *args)
        if self.path not in written_paths:
            written_paths.add(self.path)
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Table, "_write", write_then_fail)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_batch_result_with_small_batches_and_failures(
    spark, exchange, odd_tables, tmp_path, monkeypatch, name
):
    static_inputs = InputTables(spark, odd_tables)
    landing_dir = tmp_path / "landing"

    def create_job():
        return STREAM_JOBS[name](
            Store(spark, tmp_path / "store", base=static_inputs), static_inputs
        )

    specs = create_job().sources
    rows_by_source = {spec.name: list(exchange.rows(spec)) for spec in specs}
    if name not in ORDER_DEPENDENT_JOBS:
        for rows in rows_by_source.values():
            random.Random(0).shuffle(rows)

    def append_chunk(index: int) -> None:
        for spec in specs:
            rows = rows_by_source[spec.name]
            append_input_file(
                landing_dir,
                spec,
                rows[len(rows) * index // 3 : len(rows) * (index + 1) // 3],
            )

    def restart_job():
        return create_job().catch_up(InputTables(spark, landing_dir), files_per_batch=1)

    append_chunk(0)
    restart_job()
    append_chunk(1)
    append_chunk(2)
    inject_failure_after_first_writes(monkeypatch)
    result, n_failures = None, 0
    while result is None:
        try:
            result = restart_job()
        except (StreamingQueryException, InterruptedError) as exc:
            assert "stopped by the test" in str(exc)
            n_failures += 1
    assert n_failures > 0
    assert_tables_equal(
        result, run_sql(odd_tables, load_sql_statements()[PLAN_BY_JOB[name]])
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends one input file per given table and runs a job on the new data."""
    landing_dir = tmp_path / "landing"

    def append_and_run(job, *source_batches):
        for spec, rows in source_batches:
            append_input_file(landing_dir, spec, rows)
        return job.catch_up(InputTables(spark, landing_dir))

    return append_and_run


def test_feed_archive_handles_each_frame_once_and_keeps_malformed_messages(
    spark, tmp_path, deliver
):
    handled_ids = []
    job = FeedArchive(
        spark,
        tmp_path,
        lambda frames_df: handled_ids.append(values(frames_df, "frame_id")),
    )
    # The malformed message is synthetic.
    malformed_frame = make_feed_frame(2, CLOSE) | {"message": "ping"}
    deliver(
        job,
        (
            TICKER_FEED,
            [make_feed_frame(1, CLOSE), make_feed_frame(1, CLOSE), malformed_frame],
        ),
    )
    deliver(
        job,
        (TICKER_FEED, [make_feed_frame(3, NOW + timedelta(days=90)), malformed_frame]),
    )
    assert handled_ids == [[1, 2], [3]]
    assert values(job.frames.read(), "raw_message") == [None, None, "ping"]


def test_late_trades_are_written_to_side_table_once(spark, tmp_path, deliver):
    job = MinuteBars(spark, tmp_path)
    on_time_trade = trade(1, CLOSE, published_at=CLOSE + timedelta(minutes=10))
    late_trade = trade(
        2, CLOSE, published_at=CLOSE + timedelta(minutes=10, microseconds=1)
    )
    deliver(job, (TRADES, [on_time_trade, late_trade]))
    bars_df = deliver(job, (TRADES, [late_trade]))
    assert values(bars_df, "end_period_ts", "n_trades") == [
        (CLOSE + timedelta(minutes=1), 1)
    ]
    assert values(job.late_trades.read(), "trade_id") == [2]


def test_minute_bars_aggregate_without_shuffle_after_deduplication(
    spark, tmp_path, deliver, monkeypatch, capsys
):
    job = MinuteBars(spark, tmp_path)
    monkeypatch.setattr(job.bars, "upsert", lambda bars_df, label: bars_df.explain())
    deliver(job, (TRADES, [trade(1, CLOSE)]))
    plan_after_dedup, _ = capsys.readouterr().out.split("InMemoryTableScan", 1)
    assert "HashAggregate" in plan_after_dedup and "Exchange" not in plan_after_dedup


def test_minute_bars_count_each_trade_once_in_skewed_minute(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("closecall.operators.grouping.ROWS_PER_TASK", 5)
    job = MinuteBars(spark, tmp_path)
    skewed_trades = [trade(n, CLOSE, n) for n in range(1, 20)]
    deliver(
        job,
        (
            TRADES,
            [
                *skewed_trades[5:],
                *skewed_trades[5:8],
                *[trade(30, CLOSE, ticker="B")] * 2,
            ],
        ),
    )
    bars_df = deliver(job, (TRADES, skewed_trades[:10])).drop("end_period_ts")
    assert values(bars_df) == [("A", 1, 19, 1, 19, 19, 19), ("B", 50, 50, 50, 50, 1, 1)]


def test_late_trade_merges_two_bursts(spark, tmp_path, deliver):
    job = TradingBursts(spark, tmp_path)
    first, middle, last = (
        trade(n, CLOSE + timedelta(minutes=30 * n), 40 + n) for n in range(3)
    )
    assert values(deliver(job, (TRADES, [first, last])), "n_trades") == [1, 1]
    merged_bursts = [("A", first["ts"], last["ts"], 3, 3, 2)]
    assert values(deliver(job, (TRADES, [middle]))) == merged_bursts
    assert values(deliver(job, (TRADES, [first]))) == merged_bursts


def test_jobs_sharing_a_directory_each_process_every_trade(spark, tmp_path, deliver):
    deliver(MinuteBars(spark, tmp_path), (TRADES, [trade(1, CLOSE)]))
    assert values(deliver(TradingBursts(spark, tmp_path)), "n_trades") == [1]


def test_running_query_processes_new_files(spark, tmp_path):
    job = MinuteBars(spark, tmp_path)
    landing_dir = tmp_path / "landing"
    append_input_file(landing_dir, TRADES, [trade(1, CLOSE)])
    query = job.start(
        *job.streams(InputTables(spark, landing_dir)), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_input_file(landing_dir, TRADES, [trade(1, CLOSE), trade(2, CLOSE)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(job.result(), "n_trades") == [2]


def test_late_sequence_numbers_split_then_close_a_gap(spark, tmp_path, deliver):
    def get_gaps_after(*sequence_numbers: int):
        frames = [make_feed_frame(seq, CLOSE, seq) for seq in sequence_numbers]
        gaps_df = deliver(FeedGaps(spark, tmp_path), (TICKER_FEED, frames))
        return values(gaps_df, "first_missing", "last_missing")

    assert get_gaps_after(5, 9) == [(6, 8)]
    assert get_gaps_after(7, 2) == [(3, 4), (6, 6), (8, 8)]
    assert get_gaps_after(3, 4, 6, 7, 8, 10) == []


def test_late_quote_updates_previously_written_trade(spark, tmp_path, deliver):
    job = QuotedTrades(spark, tmp_path)
    trades = [trade(1, CLOSE), trade(2, CLOSE + timedelta(microseconds=1))]
    assert values(deliver(job, (TRADES, trades), (TICKER_FEED, [])), "yes_bid") == [
        None,
        None,
    ]
    quote = make_feed_frame(1, CLOSE - timedelta(seconds=60), yes_bid=4, yes_ask=6)
    updated_df = deliver(job, (TRADES, []), (TICKER_FEED, [quote]))
    assert values(updated_df, "trade_id", "yes_bid") == [(1, 4), (2, None)]


def test_market_is_marked_synced_after_third_period_and_still_receives_bars(
    spark, tmp_path, deliver
):
    store = Store(spark, tmp_path)
    store.markets.replace(
        create_df(spark, MARKETS, [market("A", candles_synced_at=None)])
    )

    def ingest_periods(*periods: int):
        pages = [
            make_candle_page(p, p, {"A": [make_raw_bar(CLOSE, 50)]}) for p in periods
        ]
        bars_df = deliver(CandleStream(store, NOW), (CANDLE_PAGES, pages))
        return values(bars_df, "period_interval"), values(
            store.markets.read(), "candles_synced_at"
        )

    assert ingest_periods(1, 60) == ([1, 60], [None])
    assert ingest_periods(1440) == ([1, 60, 1440], [NOW])
    assert ingest_periods(5) == ([1, 5, 60, 1440], [NOW])


def test_candle_stream_returns_only_inserted_bars_and_reports_out_of_order_bar(
    spark, tmp_path, deliver
):
    store = Store(spark, tmp_path)
    store.markets.replace(
        create_df(spark, MARKETS, [market("A", candles_synced_at=None)])
    )
    store.candles.replace(create_df(spark, CANDLESTICKS, [bar("A", 1, NOW, 10)]))
    job = CandleStream(store, NOW)
    for page_ids in ([5], [4, 6]):
        bars_by_page = {
            n: [make_raw_bar(NOW, 99), make_raw_bar(CLOSE, n)] for n in page_ids
        }
        result = deliver(
            job,
            (
                CANDLE_PAGES,
                [make_candle_page(n, 1, {"A": bars_by_page[n]}) for n in bars_by_page],
            ),
        )
    assert values(result, "price_close") == [5]
    assert values(job.overtaken.read()) == [("A", 1, CLOSE, 4)]


def test_candle_stream_reaggregates_only_tickers_in_micro_batch(
    spark, tmp_path, deliver, monkeypatch
):
    tickers_per_call = []

    def spy_fully_answered(requests_df):
        tickers_per_call.append(values(requests_df, "ticker"))
        return fully_answered(requests_df)

    monkeypatch.setattr("closecall.streaming.pages.fully_answered", spy_fully_answered)
    store = Store(spark, tmp_path)
    store.markets.replace(
        create_df(spark, MARKETS, [market(t, candles_synced_at=None) for t in "ABC"])
    )
    deliver(
        CandleStream(store),
        (CANDLE_PAGES, [make_candle_page(1, 1, dict.fromkeys("ABC"))]),
    )
    deliver(CandleStream(store), (CANDLE_PAGES, [make_candle_page(2, 60, {"B": []})]))
    assert tickers_per_call == [["A", "B", "C"], ["B", "B"]]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_price_jump_alerts_are_independent_of_file_order(
    spark, tmp_path, files_per_batch
):
    # Frame 2 has a later event time than frame 4, so frame 4 is ignored once frame 2 arrives.
    updates = [(1, 9, 10), (2, 5, 30), (3, 8, 50), (4, 7, 70), (5, 1, 75)]
    frames = {
        n: make_feed_frame(n, before_close(minutes=offset), price=price)
        for n, offset, price in updates
    }
    for frame_ids in ([3, 4, 5], [1], [2, 4]):
        append_input_file(tmp_path, TICKER_FEED, [frames[n] for n in frame_ids])
    alerts_df = PriceJumps(spark, tmp_path).catch_up(
        InputTables(spark, tmp_path), files_per_batch
    )
    assert values(alerts_df, "frame_id", "previous_price") == [(2, 10), (5, 30)]


def test_live_accuracy_stays_consistent_after_market_result_correction(
    spark, tmp_path, deliver
):
    def restart_job(result: str, frame: dict):
        job = LiveAccuracy(
            spark, tmp_path, create_df(spark, MARKETS, [market("A", result=result)])
        )
        return values(deliver(job, (TICKER_FEED, [frame])), "brier_score", "n_markets")

    report = restart_job(
        "yes", make_feed_frame(1, before_close(days=20), yes_bid=49, yes_ask=51)
    )
    assert report == [(0.25, 1)] * 11
    report = restart_job(
        "no", make_feed_frame(2, before_close(minutes=20), yes_bid=89, yes_ask=91)
    )
    assert report == [(0.01, 1)] + [(0.25, 1)] * 10


def run_and_explain(job, inputs: InputTables, capsys) -> str:
    """Run a job on all available input and return the physical plan of its last micro-batch."""
    query = job.start(*job.streams(inputs))
    query.awaitTermination()
    query.explain()
    return capsys.readouterr().out


def test_live_accuracy_broadcasts_markets_without_salting(spark, tmp_path, capsys):
    append_input_file(
        tmp_path,
        TICKER_FEED,
        [make_feed_frame(1, before_close(days=20), yes_bid=49, yes_ask=51)],
    )
    job = LiveAccuracy(spark, tmp_path, create_df(spark, MARKETS, [market("A")]))
    plan = run_and_explain(job, InputTables(spark, tmp_path), capsys)
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_live_accuracy_falls_back_to_sort_merge_join_above_broadcast_limit(
    spark, tmp_path, capsys
):
    markets_df = create_df(spark, MARKETS, [market("A"), market("B", result="no")])
    inputs = InputTables(spark, tmp_path)
    early_ts = before_close(days=20)
    late_ts = before_close(minutes=20)
    append_input_file(
        tmp_path, TICKER_FEED, [make_feed_frame(1, early_ts, yes_bid=49, yes_ask=51)]
    )
    LiveAccuracy(spark, tmp_path, markets_df).catch_up(inputs)
    append_input_file(
        tmp_path, TICKER_FEED, [make_feed_frame(3, late_ts, yes_bid=89, yes_ask=91)]
    )
    append_input_file(
        tmp_path, TICKER_FEED, [make_feed_frame(2, late_ts, yes_bid=9, yes_ask=11)]
    )
    append_input_file(
        tmp_path,
        TICKER_FEED,
        [make_feed_frame(4, early_ts, market_ticker="B", yes_bid=49, yes_ask=51)],
    )
    job = LiveAccuracy(spark, tmp_path, markets_df, broadcast_limit=1)
    plan = run_and_explain(job, inputs, capsys)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert (
        values(job.result(), "brier_score", "n_markets")
        == [(0.13, 2)] + [(0.25, 2)] * 10
    )


def test_highest_snapshot_id_replaces_order_book_regardless_of_arrival_order(
    spark, tmp_path, deliver
):
    job = BookArchive(spark, tmp_path)
    first_batch = [
        make_orderbook_snapshot(
            5, CLOSE, yes=[(10, 1), (30, 2), (10, 4), None], no=[(60, 8)]
        ),
        make_orderbook_snapshot(1, NOW, yes=[(20, 1)]),
    ]
    second_batch = [
        make_orderbook_snapshot(4, CLOSE, yes=[(99, 1)]),
        make_orderbook_snapshot(2, NOW, yes=None, no=[(50, 0)]),
    ]
    deliver(job, (ORDERBOOK_SNAPSHOTS, first_batch))
    assert values(
        deliver(job, (ORDERBOOK_SNAPSHOTS, second_batch)).drop("ticker", "captured_at")
    ) == [
        (5, "no", 60, 8, 1),
        (5, "yes", 10, 5, 2),
        (5, "yes", 30, 2, 1),
    ]
    assert values(job.empty_books()) == [("A", NOW, 2)]
    rejected_levels = values(
        job.rejected_levels.read(), "snapshot_id", "level_no", "reason"
    )
    assert rejected_levels == [(2, 1, "qty_not_positive"), (5, 4, "missing_price")]
