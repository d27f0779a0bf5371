"""Parsing of live ticker feed frames. Supports both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when

from closecall.functions.times import from_epoch_seconds
from closecall.sources.json_text import with_json_object

QUOTE_COLUMNS = ("price", "yes_bid", "yes_ask", "volume", "open_interest")

_MESSAGE_SCHEMA = """
    type string,
    seq bigint,
    msg struct<
        market_ticker string,
        price int,
        yes_bid int,
        yes_ask int,
        volume bigint,
        open_interest bigint,
        ts bigint>
"""


def decode_frames(frames_df: DataFrame) -> DataFrame:
    """Decode all frames into typed columns. Malformed frames keep their text in `raw_message`."""
    is_readable = isnotnull("content")
    return with_json_object(frames_df, "message", _MESSAGE_SCHEMA, "content").select(
        "frame_id",
        "connection_id",
        "received_at",
        is_readable.alias("is_readable"),
        col("content.type").alias("message_type"),
        "content.seq",
        col("content.msg.market_ticker").alias("ticker"),
        *[f"content.msg.{name}" for name in QUOTE_COLUMNS],
        from_epoch_seconds(col("content.msg.ts")).alias("event_time"),
        when(~is_readable, col("message")).alias("raw_message"),
    )


def filter_ticker_updates(frames_df: DataFrame) -> DataFrame:
    """Return decoded ticker updates with a non-null ticker and event time, keeping duplicates."""
    return decode_frames(frames_df).filter(
        (col("message_type") == "ticker")
        & isnotnull("ticker")
        & isnotnull("event_time")
    )


def deduplicate_updates(frames_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct updates with `frame_id`, `ticker`, `event_time` and the given columns."""
    return (
        filter_ticker_updates(frames_df)
        .select("frame_id", "ticker", "event_time", *columns)
        .distinct()
    )


def is_valid_quote() -> Column:
    """Return a condition that is true when both sides are quoted and the bid is below the ask."""
    return col("yes_bid") < col("yes_ask")
