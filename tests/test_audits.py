"""Tests for data quality audits of stored and landed data, using hand-computed expected values.

The malformed response bodies are synthetic.
"""

from datetime import timedelta

from closecall.plans import audits
from tests.building import (
    CLOSE,
    NOW,
    bar,
    before_close,
    make_candle_page,
    make_raw_bar,
    listing,
    market,
    make_market_page,
    values,
)


def test_duplicate_candles_conflict_only_if_values_differ(run_plan):
    null_prices = dict.fromkeys(["price_open", "price_high", "price_low"])
    stored = [
        bar("A", 1, CLOSE, 50, **null_prices),
        bar("SAME", 1, CLOSE, 50, **null_prices),
    ]
    landed = {
        "A": [
            make_raw_bar(CLOSE, 50),
            make_raw_bar(CLOSE, None),
            make_raw_bar(CLOSE, 53),
        ],
        "SAME": [make_raw_bar(CLOSE, 50)],
        "NEW": [make_raw_bar(CLOSE, None), make_raw_bar(CLOSE, None, volume=2)],
    }
    pages = [make_candle_page(1, 1, landed)]
    assert values(
        run_plan(audits.candle_conflicts, candlesticks=stored, candle_pages=pages)
    ) == [
        ("A", 1, CLOSE, 4, 3, True, 50, 53),
        ("NEW", 1, CLOSE, 2, 2, False, None, None),
    ]


def test_candle_quality_audit_flags_invalid_bars(run_plan):
    bars = [
        bar("SOUND", 60, CLOSE, 100, price_low=0, volume=0),
        bar("IDLE", 60, CLOSE, None),
        bar("A", 5, before_close(seconds=1), 50),
        bar("B", 1440, CLOSE, 101),
        bar("C", 1, CLOSE, 50, price_open=None, price_high=49, open_interest=-1),
    ]
    actual = run_plan(audits.candle_quality_audit, candlesticks=bars)
    assert values(actual, "ticker", "problem") == [
        ("A", "unknown_period"),
        ("B", "off_grid"),
        ("B", "price_range"),
        ("C", "negative_count"),
        ("C", "partial_prices"),
        ("C", "price_order"),
    ]


def test_market_quality_audit_flags_invalid_markets(run_plan):
    markets = [
        market("SOUND", volume_fp="0120.99"),
        market(
            "OPEN",
            status="active",
            result=None,
            close_time=None,
            candles_synced_at=None,
        ),
        market("A", result="", volume_fp="120."),
        market(
            "B",
            result=None,
            settlement_ts=before_close(seconds=1),
            candles_synced_at=None,
        ),
    ]
    bars = [bar("SOUND", 1, CLOSE, 50), bar("B", 1, CLOSE, 50)]
    assert values(
        run_plan(audits.market_quality_audit, markets=markets, candlesticks=bars)
    ) == [
        ("A", "count_text"),
        ("A", "odd_result"),
        ("A", "synced_without_bars"),
        ("B", "bars_without_mark"),
        ("B", "no_result"),
        ("B", "time_order"),
    ]


def test_page_with_trailing_text_after_json_is_malformed(run_plan):
    pages = [
        make_market_page(1, [listing("A")], http_status=300),
        make_market_page(2, [], body='{"markets":[{"ticker":"A"}]},"cursor":"x"'),
        make_market_page(3, [], body=None),
        make_market_page(4, None),
        make_market_page(5, [listing("A"), {}]),
    ]
    actual = run_plan(audits.landing_health, market_pages=pages, candle_pages=[])
    assert values(actual) == [("markets", NOW.date(), 5, 1, 2, 1, 1, 2)]


def test_cursor_chain_audit_counts_refetched_pages_and_handles_cycles(run_plan):
    listings = [listing("A")]
    pages = [
        make_market_page(1, listings, "a"),
        make_market_page(2, listings, "lost", request_cursor="a"),
        make_market_page(3, listings * 2, "", request_cursor="a"),
        make_market_page(4, listings, "loop", request_cursor=""),
        make_market_page(5, listings, "loop", request_cursor="loop"),
        make_market_page(6, [], "a"),
    ]
    actual = run_plan(audits.cursor_chain_audit, market_pages=pages).drop(
        "last_fetched_at"
    )
    assert values(actual) == [(1, 3, 4, True), (4, 2, 2, False), (6, 1, 0, True)]


def test_missed_settlements_reports_only_latest_listings_outside_sync_window(run_plan):
    cutoff = NOW - timedelta(hours=48)
    before_cutoff = {"settlement_ts": cutoff - timedelta(seconds=1)}
    listings = [
        listing("CORRECTED", result="no", **before_cutoff),
        listing("UNCHANGED", **before_cutoff),
        listing("UNDATED", settlement_ts=None),
        listing("REDATED", **before_cutoff),
        listing("REDATED", settlement_ts=cutoff),
    ]
    markets = [market("CORRECTED"), market("UNCHANGED")]
    pages = [make_market_page(1, listings)]
    actual = run_plan(audits.missed_settlements, markets=markets, market_pages=pages)
    assert values(actual.drop("settlement_ts")) == [
        ("CORRECTED", "outdated", "no", "yes"),
        ("UNDATED", "missing", "yes", None),
    ]


def test_overlap_coverage_uses_first_listing_per_market(run_plan):
    settled_at = market("A")["settlement_ts"]
    pages = [
        make_market_page(1, [listing("A")], fetched_at=settled_at + timedelta(hours=6)),
        make_market_page(
            2, [listing("A"), listing("B")], fetched_at=settled_at + timedelta(hours=7)
        ),
    ]
    actual = run_plan(audits.sync_overlap_coverage, market_pages=pages)
    assert values(actual)[:3] == [(1, 2, 0, 0), (6, 2, 1, 0.5), (12, 2, 2, 1)]


def test_reverting_to_earlier_values_creates_new_version(run_plan):
    pages = [
        make_market_page(1, [listing("A", result=""), listing("A", result=None)]),
        make_market_page(2, [listing("A", result=None)] * 2, fetched_at=CLOSE),
    ]
    actual = run_plan(audits.market_revision_history, market_pages=pages)
    assert values(
        actual, "version_no", "result", "n_seen", "valid_from", "valid_to"
    ) == [
        (1, None, 2, CLOSE, NOW),
        (2, "", 1, NOW, NOW),
        (3, None, 1, NOW, None),
    ]
