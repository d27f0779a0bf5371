"""Registry of streaming job factories, keyed by job name."""

from collections.abc import Callable

from closecall.analytics.catalogue import categorise
from closecall.sources.inputs import InputTables
from closecall.sources.store import Store
from closecall.streaming.base import StreamJob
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

StreamJobFactory = Callable[[Store, InputTables], StreamJob]


def _make_job_factory(job_cls: type[StreamJob]) -> StreamJobFactory:
    return lambda store, _landing: job_cls(store.spark, store.folder)


def _create_live_accuracy_job(store: Store, _landing: InputTables) -> StreamJob:
    return LiveAccuracy(store.spark, store.folder, store.markets.read())


def _create_category_volume_job(store: Store, landing: InputTables) -> StreamJob:
    markets = categorise(store.markets.read(), landing.events, landing.series)
    return CategoryVolume(store.spark, store.folder, markets)


STREAM_JOBS: dict[str, StreamJobFactory] = {
    MarketStream.name: lambda store, _landing: MarketStream(store),
    CandleStream.name: lambda store, _landing: CandleStream(store),
    FeedArchive.name: _make_job_factory(FeedArchive),
    LatestQuotes.name: _make_job_factory(LatestQuotes),
    FeedGaps.name: _make_job_factory(FeedGaps),
    PriceJumps.name: _make_job_factory(PriceJumps),
    LiveAccuracy.name: _create_live_accuracy_job,
    MinuteBars.name: _make_job_factory(MinuteBars),
    CategoryVolume.name: _create_category_volume_job,
    TradingBursts.name: _make_job_factory(TradingBursts),
    QuotedTrades.name: _make_job_factory(QuotedTrades),
    BookArchive.name: _make_job_factory(BookArchive),
}
