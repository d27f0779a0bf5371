"""Builders for small input tables. Each row has plausible defaults that a test can override."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecall.functions.times import utc
from closecall.schemas import EXCHANGE_MARKET_COLUMNS, PRICE_COLUMNS, TableSpec

NOW = utc("2025-07-01")
CLOSE = utc("2025-06-30T12:00")


def before_close(**duration: float) -> datetime:
    return CLOSE - timedelta(**duration)


def market(ticker: str, **overrides) -> dict:
    return {
        "ticker": ticker,
        "event_ticker": "E",
        "market_type": "binary",
        "created_time": before_close(days=40),
        "open_time": before_close(days=39),
        "close_time": CLOSE,
        "status": "finalized",
        "volume": 120,
        "volume_fp": "120.00",
        "result": "yes",
        "open_interest": 40,
        "open_interest_fp": "40.00",
        "settlement_ts": CLOSE + timedelta(hours=1),
        "candles_synced_at": CLOSE + timedelta(hours=2),
    } | overrides


def listing(ticker: str, **overrides) -> dict:
    """Build a market entry for a listing page."""
    return {
        k: v for k, v in market(ticker).items() if k in EXCHANGE_MARKET_COLUMNS
    } | overrides


def bar(
    ticker: str, period: int, end: datetime, price: int | None, **overrides
) -> dict:
    key = {"ticker": ticker, "period_interval": period, "end_period_ts": end}
    return (
        key
        | dict.fromkeys(PRICE_COLUMNS, price)
        | {"volume": 1, "open_interest": 1}
        | overrides
    )


def make_raw_bar(end: datetime, close: int | None, **overrides) -> dict:
    """Build a bar in the API response format."""
    counts = {"volume": 1, "open_interest": 1}
    return (
        {"end_period_ts": int(end.timestamp()), "price": {"close": close}}
        | counts
        | overrides
    )


def trade(trade_id: int, ts: datetime, price: int | None = 50, **overrides) -> dict:
    fields = {"trade_id": trade_id, "ts": ts, "price": price}
    return (
        fields
        | {"ticker": "A", "qty": 1, "taker_side": "yes", "published_at": ts}
        | overrides
    )


def to_json(value) -> str:
    return json.dumps(value, default=datetime.isoformat, ensure_ascii=False)


def make_market_page(
    page_id: int, listings: Sequence | None, cursor: str | None = "", **overrides
) -> dict:
    body = to_json({"cursor": cursor, "markets": listings})
    return {
        "page_id": page_id,
        "fetched_at": NOW,
        "http_status": 200,
        "body": body,
    } | overrides


def make_candle_page(
    page_id: int,
    period: int,
    bars_by_ticker: Mapping[str, Sequence | None],
    **overrides,
) -> dict:
    entries = [
        {"market_ticker": ticker, "candlesticks": bars}
        for ticker, bars in bars_by_ticker.items()
    ]
    return {
        "page_id": page_id,
        "fetched_at": NOW,
        "market_tickers": ",".join(filter(None, bars_by_ticker)),
        "period_interval": period,
        "start_ts": 0,
        "end_ts": int(NOW.timestamp()),
        "http_status": 200,
        "body": to_json({"markets": entries}),
    } | overrides


def make_feed_frame(
    frame_id: int, ts: datetime, seq: int | None = None, connection: int = 1, **msg
) -> dict:
    update = {"market_ticker": "A", "ts": int(ts.timestamp())} | msg
    payload = to_json({"type": "ticker", "seq": seq, "msg": update})
    return {
        "frame_id": frame_id,
        "connection_id": connection,
        "received_at": ts,
        "message": payload,
    }


def make_orderbook_snapshot(
    snapshot_id: int,
    captured_at: datetime,
    yes: Sequence | None = (),
    no: Sequence | None = (),
) -> dict:
    """Build an order book snapshot. Each side is a list of (price, quantity) levels."""
    sides = {"yes_bids": yes, "no_bids": no}
    return {
        "snapshot_id": snapshot_id,
        "ticker": "A",
        "captured_at": captured_at,
    } | sides


def create_df(
    spark: SparkSession, spec_or_ddl: TableSpec | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using a table spec or DDL string as the schema."""
    schema = (
        spec_or_ddl.schema
        if isinstance(spec_or_ddl, TableSpec)
        else StructType.fromDDL(spec_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def append_input_file(data_dir: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table in `data_dir`. Streams read files in the order added."""
    table_dir = data_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    # Spark skips hidden files, so a running stream never sees a partially written file.
    temp_path = table_dir / ".landing"
    pq.write_table(_to_arrow_table(spec.schema, rows), temp_path)
    os.utime(temp_path, (NOW.timestamp() + file_index,) * 2)
    temp_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (default: all) as sorted tuples, or as scalars for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*[column.to_pylist() for column in table.columns], strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    names = schema.fieldNames()
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))
