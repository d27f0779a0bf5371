"""Explicit schemas and primary keys of the input tables. Readers never infer a schema."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and primary key."""

    name: str
    schema: StructType
    key: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        """Non-nullable columns. Parquet does not enforce this, so jobs validate before writing."""
        return [field.name for field in self.schema if not field.nullable]


MARKETS = TableSpec(
    "markets",
    StructType()
    .add("ticker", TEXT, nullable=False)
    .add("event_ticker", TEXT, nullable=False)
    .add("market_type", TEXT, nullable=False)
    .add("created_time", INSTANT, nullable=False)
    .add("updated_time", INSTANT)
    .add("open_time", INSTANT, nullable=False)
    .add("close_time", INSTANT)
    .add("latest_expiration_time", INSTANT)
    .add("status", TEXT, nullable=False)
    .add("volume", LONG, nullable=False)
    .add("volume_fp", TEXT, nullable=False)
    .add("result", TEXT)
    .add("open_interest", LONG, nullable=False)
    .add("open_interest_fp", TEXT, nullable=False)
    .add("settlement_ts", INSTANT)
    .add("series_ticker", TEXT)
    .add("category", TEXT)
    .add("candles_synced_at", INSTANT),
    key=("ticker",),
)

# Market columns populated by the jobs; all others come from the exchange.
LOCAL_MARKET_COLUMNS = ("series_ticker", "category", "candles_synced_at")
EXCHANGE_MARKET_COLUMNS = tuple(
    c for c in MARKETS.columns if c not in LOCAL_MARKET_COLUMNS
)

CANDLESTICKS = TableSpec(
    "candlesticks",
    StructType()
    .add("ticker", TEXT, nullable=False)
    .add("period_interval", INT, nullable=False)
    .add("end_period_ts", INSTANT, nullable=False)
    .add("price_open", INT)
    .add("price_high", INT)
    .add("price_low", INT)
    .add("price_close", INT)
    .add("volume", LONG, nullable=False)
    .add("open_interest", LONG, nullable=False),
    key=("ticker", "period_interval", "end_period_ts"),
)

PRICE_COLUMNS = ("price_open", "price_high", "price_low", "price_close")

SYNC_METADATA = TableSpec(
    "sync_metadata",
    StructType()
    .add("sync_key", TEXT, nullable=False)
    .add("sync_value", TEXT)
    .add("updated", INSTANT),
    key=("sync_key",),
)

MARKET_PAGES = TableSpec(
    "market_pages",
    StructType()
    .add("page_id", LONG, nullable=False)
    .add("fetched_at", INSTANT, nullable=False)
    .add("request_cursor", TEXT)
    .add("http_status", INT, nullable=False)
    .add("body", TEXT),
    key=("page_id",),
)

CANDLE_PAGES = TableSpec(
    "candle_pages",
    StructType()
    .add("page_id", LONG, nullable=False)
    .add("fetched_at", INSTANT, nullable=False)
    .add("market_tickers", TEXT, nullable=False)
    .add("period_interval", INT, nullable=False)
    .add("start_ts", LONG, nullable=False)
    .add("end_ts", LONG, nullable=False)
    .add("http_status", INT, nullable=False)
    .add("body", TEXT),
    key=("page_id",),
)

MARKET_EVENTS = TableSpec(
    "market_events",
    StructType()
    .add("event_ticker", TEXT, nullable=False)
    .add("series_ticker", TEXT)
    .add("title", TEXT)
    .add("mutually_exclusive", FLAG)
    .add("created_time", INSTANT)
    .add("milestones", ArrayType(TEXT)),
    key=("event_ticker",),
)

MARKET_SERIES = TableSpec(
    "market_series",
    StructType()
    .add("series_ticker", TEXT, nullable=False)
    .add("title", TEXT)
    .add("category", TEXT)
    .add("frequency", TEXT)
    .add("tags", ArrayType(TEXT))
    .add("product_metadata", TEXT),
    key=("series_ticker",),
)

TRADES = TableSpec(
    "trades",
    StructType()
    .add("trade_id", LONG, nullable=False)
    .add("ticker", TEXT, nullable=False)
    .add("ts", INSTANT, nullable=False)
    .add("price", INT)
    .add("qty", LONG)
    .add("taker_side", TEXT)
    .add("published_at", INSTANT, nullable=False),
    key=("trade_id",),
)

TICKER_FEED = TableSpec(
    "ticker_feed",
    StructType()
    .add("frame_id", LONG, nullable=False)
    .add("connection_id", LONG, nullable=False)
    .add("received_at", INSTANT, nullable=False)
    .add("message", TEXT),
    key=("frame_id",),
)

BOOK_SIDE = ArrayType(StructType().add("price", INT).add("qty", LONG))

ORDERBOOK_SNAPSHOTS = TableSpec(
    "orderbook_snapshots",
    StructType()
    .add("snapshot_id", LONG, nullable=False)
    .add("ticker", TEXT, nullable=False)
    .add("captured_at", INSTANT, nullable=False)
    .add("yes_bids", BOOK_SIDE)
    .add("no_bids", BOOK_SIDE),
    key=("snapshot_id",),
)

# Tables maintained by the sync jobs. They do not exist before the first run.
STORED_TABLES = (MARKETS, CANDLESTICKS, SYNC_METADATA)
