"""Streaming jobs that ingest landed API pages into the store."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from closecall.analytics.backfill import fully_answered, get_pending_markets
from closecall.analytics.listings import (
    VERSION_ORDER,
    get_latest_listings,
    is_eligible_listing,
)
from closecall.jobs.candle_backfill import LANDING_ORDER, insert_new_bars, mark_synced
from closecall.jobs.market_sync import upsert_markets
from closecall.operators.joins import broadcast_if_small
from closecall.operators.merge import semi_join
from closecall.schemas import CANDLE_PAGES, CANDLESTICKS, MARKET_PAGES
from closecall.session import cached
from closecall.sources.pages import (
    get_answered_requests,
    decode_candle_pages,
    landed_bars,
    scan_market_pages,
)
from closecall.sources.store import Store
from closecall.sources.tables import KeyedTable, Table
from closecall.streaming.base import StreamJob

log = logging.getLogger(__name__)

_BAR_LINEAGE_SCHEMA = (
    "ticker string, period_interval int, end_period_ts timestamp, page_id bigint"
)

_LISTING_VERSION_SCHEMA = """
    ticker string, fetched_at timestamp, updated_time timestamp, page_id bigint, element_no int
"""


class MarketStream(StreamJob):
    """Upserts settled, traded markets as listing pages arrive.

    The listing version of each stored row is tracked, so a late-arriving older listing never
    overwrites a newer one.
    """

    name = "market_stream"
    sources = (MARKET_PAGES,)

    def __init__(self, store: Store):
        super().__init__(store.spark, store.folder)
        self.store = store
        self.versions = self._open(
            KeyedTable, "versions", _LISTING_VERSION_SCHEMA, ["ticker"]
        )
        self.tables.append(store.markets)
        store.create_missing()

    def prepare(self, pages: DataFrame) -> DataFrame:
        return scan_market_pages(pages).filter(
            isnotnull("problem") | is_eligible_listing()
        )

    def process(self, batch: DataFrame, label: str) -> None:
        version = struct(*VERSION_ORDER)
        applied_versions = self.versions.read().select(
            "ticker", version.alias("applied")
        )
        candidates = get_latest_listings(batch.filter(isnull("problem")))
        is_newer = isnull("applied") | (version > col("applied"))
        with (
            cached(batch),
            cached(
                candidates.join(applied_versions, "ticker", "left").filter(is_newer)
            ) as updates,
        ):
            self.store.set_aside(MARKET_PAGES, batch)
            if not updates.isEmpty():
                upsert_markets(self.store, updates)
                self.versions.upsert(updates, label)

    def result(self) -> DataFrame:
        return self.store.markets.read()


class CandleStream(StreamJob):
    """Appends bars as pages arrive, and marks a market synced once all three periods have responses.

    The job tracks the markets that are pending at startup and keeps ingesting their bars after they
    are marked synced, including across restarts. The sync time is `now` if given, otherwise the
    micro-batch's processing time. The bar table is too large to rewrite between batches, so only
    `Store.compact` compacts it.

    Among duplicate bars, the lowest page id should take precedence, but stored bars are immutable.
    A bar skipped only because its file arrived out of order is logged and recorded in `overtaken`.
    """

    name = "candle_stream"
    sources = (CANDLE_PAGES,)

    def __init__(self, store: Store, now: datetime | None = None):
        super().__init__(store.spark, store.folder)
        self.store = store
        self.now = now
        self.watched = self._open(Table, "watched", "ticker string", ["ticker"])
        self.answered = self._open(
            Table, "answered", "ticker string, period_interval int"
        )
        self.added = self._open(
            Table, "added", _BAR_LINEAGE_SCHEMA, by_week_of="end_period_ts"
        )
        self.overtaken = self._open(
            Table, "overtaken", _BAR_LINEAGE_SCHEMA, by_week_of="end_period_ts"
        )
        self.tables.append(store.markets)
        store.create_missing()

    def start(self, *streams: DataFrame, **options) -> StreamingQuery:
        self.watched.append(
            self.watched.absent(get_pending_markets(self.store.markets.read()))
        )
        return super().start(*streams, **options)

    def prepare(self, pages: DataFrame) -> DataFrame:
        return decode_candle_pages(pages)

    def process(self, batch: DataFrame, label: str) -> None:
        tickers = self.watched.read()
        tickers = broadcast_if_small(tickers, tickers.count())
        with cached(batch) as decoded:
            self.store.set_aside(CANDLE_PAGES, decoded)
            incoming_bars = semi_join(landed_bars(decoded), tickers, ["ticker"])
            self._report_overtaken(incoming_bars, label)
            record_lineage = partial(self.added.append, label=label)
            insert_new_bars(
                self.store,
                incoming_bars,
                tickers,
                LANDING_ORDER,
                before_write=record_lineage,
            )
            responses = semi_join(
                get_answered_requests(decoded), tickers, ["ticker"]
            ).distinct()
            self.answered.append(responses, label)
            self._mark_ready(responses.select("ticker").distinct())

    def _report_overtaken(self, incoming_bars: DataFrame, label: str) -> None:
        if not self.added.exists():
            return
        existing_bars = self.added.read_near(incoming_bars).withColumnRenamed(
            "page_id", "winner"
        )
        duplicates = incoming_bars.join(existing_bars, list(CANDLESTICKS.key)).filter(
            "page_id < winner"
        )
        with cached(duplicates.select(self.overtaken.columns).distinct()) as late_bars:
            if n_late_bars := late_bars.count():
                log.warning(
                    "%d bars landed after their copies from later pages", n_late_bars
                )
                self.overtaken.append(late_bars, label)

    def _mark_ready(self, tickers: DataFrame) -> None:
        """Mark pending markets in `tickers` as synced if every period now has a response.

        Other markets received no new responses, so they do not need to be checked.
        """
        with cached(tickers):
            batch_tickers = broadcast_if_small(tickers, tickers.count())
            complete = fully_answered(
                semi_join(self.answered.read(), batch_tickers, ["ticker"])
            )
            pending = semi_join(
                get_pending_markets(self.store.markets.read()),
                batch_tickers,
                ["ticker"],
            )
            with cached(semi_join(pending, complete, ["ticker"])) as ready:
                if not ready.isEmpty():
                    mark_synced(self.store, ready, self.now or datetime.now(UTC))

    def result(self) -> DataFrame:
        """Return the bars appended by this stream."""
        bars_without_base = Store(self.spark, self.store.folder).candles.read()
        return semi_join(bars_without_base, self.added.read(), CANDLESTICKS.key)
