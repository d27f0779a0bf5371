"""Candle backfill job: store the landed bars of ready markets, then mark those markets as synced.

The sync markers are the job's only progress state and are written last. After an interruption the
same markets are still ready, and no duplicates are written because only missing bars are inserted.

Each run decodes new pages, plus any previously indexed pages with bars for a ready market.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from closecall.analytics.backfill import get_ready_markets
from closecall.functions.times import timestamp_literal
from closecall.operators.integrity import require_valid
from closecall.operators.joins import broadcast_if_small
from closecall.operators.merge import anti_join, earliest_per_key, semi_join
from closecall.operators.totals import collect_totals
from closecall.schemas import CANDLE_PAGES, CANDLESTICKS
from closecall.session import cached, meanwhile
from closecall.sources.page_index import (
    summarise_candle_pages,
    select_pages_to_decode,
    filter_pages_by_id,
)
from closecall.sources.pages import decode_candle_pages, landed_bars
from closecall.sources.store import Store

log = logging.getLogger(__name__)

# Sort orders for deduplicating bars. The first row per key is stored.
LANDING_ORDER = ("page_id", "entry_no", "bar_no")
FETCH_ORDER = ("fetched_at", *LANDING_ORDER)


@dataclass(frozen=True)
class BackfillResult:
    """Metrics for one run. `n_offered` counts landed bars and `n_written` newly inserted ones."""

    n_markets: int
    n_offered: int
    n_written: int
    n_quarantined: int


def insert_new_bars(
    store: Store,
    incoming: DataFrame,
    tickers: DataFrame,
    order: tuple[str, ...] = FETCH_ORDER,
    before_write: Callable[[DataFrame], None] | None = None,
) -> int:
    """Deduplicate, validate and append incoming bars that are not yet stored; return their count.

    `tickers` identifies the stored markets that the bars belong to. The anti-join only uses those
    markets' existing bars from the same weeks, which avoids shuffling the whole bar table.
    `before_write` is called with the validated bars, including their positions in the landed pages.
    """
    with cached(incoming):
        existing = semi_join(store.candles.read_near(incoming), tickers, ["ticker"])
        new_bars = anti_join(incoming, existing, CANDLESTICKS.key)
        with cached(earliest_per_key(new_bars, CANDLESTICKS.key, order)) as bars:
            n_bars = require_valid(bars, CANDLESTICKS, markets=store.markets.read())
            if n_bars:
                if before_write:
                    before_write(bars)
                store.candles.append(bars)
    return n_bars


def mark_synced(store: Store, markets: DataFrame, now: datetime) -> None:
    """Set `candles_synced_at` on the given stored market rows, leaving other columns unchanged."""
    store.markets.upsert(
        markets.withColumn("candles_synced_at", timestamp_literal(now))
    )


def _decode_pages_for_tickers(
    tickers: DataFrame, pages: DataFrame, summaries: DataFrame
) -> DataFrame:
    entries = summaries.select("page_id", inline("entries")).filter(col("n_bars") > 0)
    page_ids = semi_join(entries, tickers, ["ticker"]).select("page_id").distinct()
    return decode_candle_pages(filter_pages_by_id(pages, page_ids))


def backfill_candles(
    store: Store, pages: DataFrame, now: datetime, mark: bool = True
) -> BackfillResult:
    """Run the backfill. If `mark` is false, bars are stored but their markets stay pending.

    A market with a failed page is not ready, so it is deferred to a later run without blocking
    the others. Nothing is written if there is nothing to process.
    """
    store.create_missing()
    index = store.candle_page_index
    index_exists = index.exists()
    prior_summaries = index.read()
    new_pages = decode_candle_pages(select_pages_to_decode(pages, index))
    summaries = summarise_candle_pages(new_pages)
    rejects = store.new_rejects(CANDLE_PAGES, new_pages)
    ready_markets = get_ready_markets(
        store.markets.read(), prior_summaries.unionByName(summaries)
    )
    n_written = 0
    with cached(new_pages), cached(ready_markets):
        counts = collect_totals(
            rejects, new_pages, ready_markets, (ready_markets, "n_bars")
        )
        n_quarantined, n_new_pages, n_ready, n_incoming = counts

        def write_rejects_and_index() -> None:
            # Quarantine rejects first, because an indexed page may never be decoded again.
            if n_quarantined:
                store.quarantine.append(rejects)
            if n_new_pages:
                index.append(summaries)

        with meanwhile(store.spark, write_rejects_and_index):
            if n_ready:
                tickers, decoded = (
                    broadcast_if_small(ready_markets.select("ticker"), n_ready),
                    new_pages,
                )
                if index_exists:
                    decoded = new_pages.unionByName(
                        _decode_pages_for_tickers(tickers, pages, prior_summaries)
                    )
                incoming = semi_join(landed_bars(decoded), tickers, ["ticker"])
                n_written = insert_new_bars(store, incoming, tickers)
        if n_ready and mark:
            mark_synced(store, ready_markets, now)
    result = BackfillResult(n_ready, n_incoming, n_written, n_quarantined)
    log.info("%s", result)
    return result
