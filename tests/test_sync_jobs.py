"""Tests for batch job outputs, write ordering and rerun behavior."""

import json
from datetime import timedelta
from itertools import product

import pytest

from closecall.jobs.candle_backfill import (
    BackfillResult,
    backfill_candles,
    insert_new_bars,
)
from closecall.jobs.maintenance import (
    validate_landing,
    compact_candles,
    fill_categories,
)
from closecall.jobs.market_sync import (
    Checkpoint,
    read_checkpoint,
    sync_markets,
    upsert_markets,
)
from closecall.jobs.trade_ingest import TradeArchive
from closecall.operators.integrity import IntegrityError
from closecall.schemas import (
    CANDLE_PAGES,
    CANDLESTICKS,
    MARKET_PAGES,
    MARKETS,
    SYNC_METADATA,
    TRADES,
)
from closecall.sources.inputs import InputTables
from closecall.sources.page_index import filter_pages_by_id
from closecall.sources.pages import decode_pages
from closecall.sources.store import Store
from tests.building import (
    CLOSE,
    NOW,
    bar,
    before_close,
    make_candle_page,
    list_files,
    make_raw_bar,
    listing,
    market,
    make_market_page,
    create_df,
    trade,
    values,
)
from tests.comparing import assert_tables_equal


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def stop(*_args, **_options):
    raise InterruptedError


@pytest.fixture
def decoded_pages(monkeypatch):
    """Return a function that lists the IDs of the pages decoded since its previous call."""
    page_ids = []

    def spy_decode_pages(pages_df, fields):
        page_ids.extend(values(pages_df, "page_id"))
        return decode_pages(pages_df, fields)

    def drain_page_ids() -> list[int]:
        sorted_ids, page_ids[:] = sorted(page_ids), []
        return sorted_ids

    monkeypatch.setattr("closecall.sources.pages.decode_pages", spy_decode_pages)
    return drain_page_ids


def test_lower_bound_uses_48_hour_initial_lookback_then_6_hour_overlap():
    assert Checkpoint().lower_bound(NOW) == NOW - timedelta(hours=48)
    assert Checkpoint("3", CLOSE).lower_bound(NOW) == CLOSE - timedelta(hours=6)


def test_sync_overwrites_exchange_columns_and_preserves_local_columns(spark, store):
    store.markets.replace(
        create_df(spark, MARKETS, [market("A", category="Sports"), market("B")])
    )
    store.metadata.replace(create_df(spark, SYNC_METADATA, [("note", "kept", None)]))
    listings = [
        listing("A", result=None),
        listing("NEW", status="settled"),
        listing("NEW", status="settled"),
        listing("UNTRADED", volume=0),
        listing("COMBINED", is_mve=True),
        listing("OPEN", status="active"),
        listing("OLD", settlement_ts=before_close(days=3)),
        listing("NO_VOLUME", volume=None),
        listing("NO_TIME", close_time="TBD"),
    ]
    # The truncated response body is synthetic.
    failed_pages = [
        make_market_page(2, [], http_status=503),
        make_market_page(3, [], body='{"markets":['),
    ]
    pages_df = create_df(
        spark, MARKET_PAGES, [make_market_page(1, listings), *failed_pages]
    )

    report = sync_markets(store, pages_df, NOW)

    synced_at = market("A")["candles_synced_at"]
    assert values(
        store.markets.read(), "ticker", "result", "category", "candles_synced_at"
    ) == [
        ("A", None, "Sports", synced_at),
        ("B", "yes", None, synced_at),
        ("NEW", "yes", None, None),
    ]
    checkpoint = ("markets_last_sync", "3", NOW)
    assert values(store.metadata.read()) == [checkpoint, ("note", "kept", None)]
    assert values(store.quarantine.read(), "page_id", "element_no", "reason") == [
        (1, 8, "missing_required"),
        (1, 9, "bad_time"),
        (2, 0, "http_error"),
        (3, 0, "malformed_body"),
    ]
    assert (
        report.load.n_offered,
        report.load.n_inserted,
        report.load.n_quarantined,
    ) == (3, 1, 4)
    assert list(report.markets_by_status.items()) == [("finalized", 2), ("settled", 1)]

    before_replay_df = store.markets.read()
    replay = sync_markets(store, pages_df, NOW, since=report.load.lower_bound).load
    assert (replay.n_offered, replay.n_inserted, replay.n_quarantined) == (3, 0, 0)
    assert_tables_equal(store.markets.read(), before_replay_df)


def test_incremental_sync_decodes_only_new_pages_and_pages_in_sync_window(
    spark, store, decoded_pages
):
    initial_pages = [
        make_market_page(1, [listing("OLD", settlement_ts=before_close(days=9))]),
        make_market_page(2, [listing("A"), listing("NO_VOLUME", volume=None)]),
        make_market_page(3, []),
        make_market_page(4, [listing("RECENT", settlement_ts=NOW)]),
    ]
    assert (
        sync_markets(
            store, create_df(spark, MARKET_PAGES, initial_pages), NOW
        ).load.n_offered
        == 2
    )
    assert decoded_pages() == [1, 2, 3, 4]

    late_page = make_market_page(
        0, [listing("LATE", settlement_ts=NOW)], fetched_at=before_close(days=99)
    )
    pages_df = create_df(spark, MARKET_PAGES, [*initial_pages, late_page])
    load_result = sync_markets(store, pages_df, NOW).load
    assert (
        load_result.n_offered,
        load_result.n_inserted,
        load_result.n_quarantined,
    ) == (2, 1, 0)
    assert decoded_pages() == [0, 4]

    sync_markets(store, pages_df, NOW, since=before_close(days=10))
    assert decoded_pages() == [0, 1, 2, 4]
    assert values(store.markets.read(), "ticker") == ["A", "LATE", "OLD", "RECENT"]
    assert values(store.market_page_index.read(), "page_id") == [0, 1, 2, 3, 4]


def test_page_filter_pushes_down_disjoint_id_ranges(spark, sample_tables, capsys):
    page_ids_df = create_df(spark, "page_id bigint", [(2,), (9000,)])
    filter_pages_by_id(
        InputTables(spark, sample_tables).market_pages, page_ids_df
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "LessThanOrEqual(page_id,2)" in plan
        and "GreaterThanOrEqual(page_id,9000)" in plan
    )


def test_sync_without_listings_creates_empty_tables_and_no_checkpoint(spark, store):
    sync_markets(
        store, create_df(spark, MARKET_PAGES, [make_market_page(1, None)]), NOW
    )
    assert all(
        table.exists() for table in (store.markets, store.candles, store.metadata)
    )
    assert values(store.candles.read()) == values(store.metadata.read()) == []


def test_checkpoint_does_not_advance_when_market_upsert_fails(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store.markets, "upsert", stop)
    with pytest.raises(InterruptedError):
        sync_markets(
            store,
            create_df(spark, MARKET_PAGES, [make_market_page(1, [listing("A")])]),
            NOW,
        )
    assert read_checkpoint(store.metadata.read()) == Checkpoint()


def test_rows_violating_constraints_are_not_written(spark, store):
    duplicate_df = create_df(spark, MARKETS, [market("A"), market("A", status=None)])
    with pytest.raises(
        IntegrityError, match=r"not_null:status \(1\), primary_key \(1\)"
    ):
        upsert_markets(store, duplicate_df)
    orphan_df = create_df(spark, CANDLESTICKS, [bar("UNKNOWN", 1, CLOSE, 50)])
    with pytest.raises(IntegrityError, match="foreign_key"):
        insert_new_bars(store, orphan_df, tickers=orphan_df, order=())
    assert not store.markets.exists() and not store.candles.exists()


@pytest.fixture
def candle_pages(spark, store):
    pending_markets = [
        market(ticker, candles_synced_at=None) for ticker in ("A", "IDLE", "WAITING")
    ]
    no_close_market = market("NO_CLOSE", candles_synced_at=None, close_time=None)
    store.markets.replace(
        create_df(spark, MARKETS, [*pending_markets, no_close_market])
    )
    earlier_ts = before_close(minutes=1)
    store.candles.replace(create_df(spark, CANDLESTICKS, [bar("A", 1, earlier_ts, 80)]))
    other_bars = {"IDLE": [], "NO_CLOSE": [make_raw_bar(CLOSE, 1)]}
    waiting_bars = {"WAITING": [make_raw_bar(CLOSE, 2)]}
    revised_bars = [make_raw_bar(earlier_ts, 81), make_raw_bar(CLOSE, 97)]
    pages = [
        make_candle_page(1, 1, {"A": revised_bars} | other_bars | waiting_bars),
        make_candle_page(2, 60, {"A": None} | other_bars | waiting_bars),
        make_candle_page(3, 1440, {"A": []} | other_bars),
        make_candle_page(4, 1440, {"WAITING": [make_raw_bar(CLOSE, 3, volume=None)]}),
        make_candle_page(
            5,
            1,
            {"A": [make_raw_bar(CLOSE, 99), make_raw_bar(CLOSE, 98)]},
            fetched_at=CLOSE,
        ),
    ]
    return create_df(spark, CANDLE_PAGES, pages)


def assert_backfilled(store: Store) -> None:
    assert values(store.candles.read(), "ticker", "price_close") == [
        ("A", 80),
        ("A", 99),
    ]
    synced_at_by_ticker = dict(
        values(store.markets.read(), "ticker", "candles_synced_at")
    )
    assert synced_at_by_ticker == {
        "A": NOW,
        "IDLE": NOW,
        "WAITING": None,
        "NO_CLOSE": None,
    }
    assert values(store.quarantine.read(), "page_id", "reason") == [
        (4, "incomplete_entry")
    ]


def test_backfill_inserts_missing_bars_for_ready_markets_idempotently(
    store, candle_pages, tmp_path
):
    report = backfill_candles(store, candle_pages, NOW)
    assert report == BackfillResult(
        n_markets=2, n_offered=4, n_written=1, n_quarantined=1
    )
    assert_backfilled(store)

    files_before = list_files(tmp_path)
    assert backfill_candles(
        store, candle_pages, NOW + timedelta(hours=1)
    ) == BackfillResult(0, 0, 0, 0)
    assert list_files(tmp_path) == files_before


def test_incremental_backfill_decodes_only_new_pages_and_pages_of_ready_markets(
    spark, store, candle_pages, decoded_pages
):
    backfill_candles(store, candle_pages, NOW)
    assert decoded_pages() == [1, 2, 3, 4, 5]
    retry_page = make_candle_page(
        0, 1440, {"WAITING": []}, fetched_at=before_close(days=99)
    )
    pages_df = candle_pages.union(create_df(spark, CANDLE_PAGES, [retry_page]))
    assert backfill_candles(store, pages_df, NOW) == BackfillResult(1, 2, 2, 0)
    assert decoded_pages() == [0, 1, 2]
    assert backfill_candles(store, pages_df, NOW) == BackfillResult(0, 0, 0, 0)
    assert decoded_pages() == []


@pytest.mark.parametrize(
    ("target", "write"), [("candles", "append"), ("markets", "upsert")]
)
def test_backfill_resumes_after_failed_write(
    spark, store, candle_pages, monkeypatch, target, write
):
    monkeypatch.setattr(getattr(store, target), write, stop)
    with pytest.raises(InterruptedError):
        backfill_candles(store, candle_pages, CLOSE)
    reopened_store = Store(spark, store.folder)
    backfill_candles(reopened_store, candle_pages, NOW)
    assert_backfilled(reopened_store)


def test_trades_are_deduplicated_and_partitioned_by_date(spark, tmp_path):
    archive = TradeArchive(spark, tmp_path)
    invalid_trades = [trade(3, NOW, 100), trade(4, NOW, qty=0)]
    trades = [trade(1, CLOSE), trade(1, CLOSE), trade(2, NOW), *invalid_trades]
    load_stats_df = archive.load(create_df(spark, TRADES, trades))
    assert values(load_stats_df, "n_rows", "n_repeats", "n_rejected") == [
        (2, 1, 0),
        (3, 0, 2),
    ]

    archive.load(create_df(spark, TRADES, [*trades, trade(5, CLOSE, published_at=NOW)]))
    assert values(archive.trades.read(), "trade_id") == [1, 2, 5]
    assert values(archive.rejected.read(), "reason") == [
        "price_out_of_range",
        "qty_not_positive",
    ]
    partitions = {path.name for path in (tmp_path / "trades").glob("*/trade_date=*")}
    assert partitions == {"trade_date=2025-06-30", "trade_date=2025-07-01"}


def test_compaction_writes_one_file_per_partition_and_overwrites_on_rerun(
    spark, tmp_path
):
    bars = [bar(*key, 50) for key in product("ABCDEFGHI", (1, 5), (CLOSE, NOW))]
    fragmented_df = create_df(spark, CANDLESTICKS, bars).repartition(6)
    compact_candles(fragmented_df, tmp_path)
    assert len(list(tmp_path.glob("*/period_interval=*/bar_date=*/*.parquet"))) == 4
    assert values(compact_candles(fragmented_df, tmp_path), "n_bars") == [9] * 4


def test_fill_categories_preserves_other_columns_and_is_idempotent(
    spark, odd_tables, tmp_path
):
    inputs = InputTables(spark, odd_tables)
    store = Store(spark, tmp_path, base=inputs)
    fill_categories(store, inputs.events, inputs.series)
    first_run_df = store.markets.read()
    filled_columns = ["series_ticker", "category"]
    assert_tables_equal(
        first_run_df.drop(*filled_columns), inputs.markets.drop(*filled_columns)
    )
    fill_categories(store, inputs.events, inputs.series)
    assert_tables_equal(store.markets.read(), first_run_df)


def test_validate_landing_writes_one_record_per_violation(spark, odd_tables, tmp_path):
    inputs = InputTables(spark, odd_tables)
    result = validate_landing(
        inputs.market_pages, inputs.candle_pages, inputs.markets, tmp_path
    )
    assert not result.passed
    violation_counts_df = result.offenders.groupBy("table_name", "check_name").count()
    assert values(violation_counts_df) == values(
        result.counts.filter("n_violations > 0")
    )
    assert "page_id" in json.loads(result.offenders.first().record)


def test_validate_landing_accepts_bars_for_landed_but_unsynced_market(spark, tmp_path):
    result = validate_landing(
        create_df(spark, MARKET_PAGES, [make_market_page(1, [listing("A")])]),
        create_df(
            spark,
            CANDLE_PAGES,
            [make_candle_page(1, 1, {"A": [make_raw_bar(CLOSE, 5)]})],
        ),
        create_df(spark, MARKETS, []),
        tmp_path,
    )
    assert result.passed
    assert values(result.counts, "n_violations") == [0] * 18
