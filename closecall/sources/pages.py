"""Decode and flatten raw API responses into typed rows. None of these steps needs a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    expr,
    inline,
    isnull,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    split,
    struct,
    when,
)

from closecall.functions.conditions import any_of, first_matching_label
from closecall.functions.times import from_epoch_seconds, parse_iso_timestamp
from closecall.schemas import EXCHANGE_MARKET_COLUMNS, INSTANT, MARKETS, TableSpec
from closecall.sources.json_text import with_json_object

# Reasons for quarantining a page or one of its elements.
HTTP_ERROR = "http_error"
MALFORMED_BODY = "malformed_body"
INCOMPLETE_ENTRY = "incomplete_entry"
MISSING_REQUIRED = "missing_required"
BAD_TIME = "bad_time"

# The `element_no` of a page-level row; actual elements are numbered from 1.
PAGE_LEVEL_ELEMENT_NO = 0

_CANDLE_BODY_SCHEMA = """
    markets array<struct<
        market_ticker string,
        candlesticks array<struct<
            end_period_ts bigint,
            price struct<open int, high int, low int, close int>,
            volume bigint,
            open_interest bigint>>>>
"""


def decode_pages(pages_df: DataFrame, fields_ddl: str) -> DataFrame:
    """Replace `body` with the decoded `content`, and set `problem` on failed or malformed pages."""
    is_success = col("http_status").between(200, 299)
    responses_df = pages_df.withColumn("body", when(is_success, col("body")))
    problem = first_matching_label(
        {HTTP_ERROR: ~is_success, MALFORMED_BODY: col("content").isNull()}
    )
    decoded_df = with_json_object(responses_df, "body", fields_ddl, "content")
    return decoded_df.withColumn("problem", problem).drop("body")


def with_page_metadata(pages_df: DataFrame) -> DataFrame:
    """Add each page's `problem`, `next_cursor` and `n_entries` without decoding its entries."""
    decoded_df = decode_pages(pages_df, "cursor string, markets array<struct<>>")
    return decoded_df.withColumns(
        {
            "next_cursor": nullif(col("content.cursor"), lit("")),
            "n_entries": coalesce(array_size("content.markets"), lit(0)),
        }
    ).drop("content")


def explode_page_elements(
    pages_df: DataFrame,
    array_field: str,
    spec: TableSpec,
    columns: tuple[str, ...] | None = None,
    flags: tuple[str, ...] = (),
) -> DataFrame:
    """Explode the body's `array_field` into one typed row per market, trade, event or series.

    Each row has `page_id`, `element_no`, `fetched_at`, the `columns` of `spec`, the boolean `flags`
    (false if absent), and any validation error in `problem`. An unreadable page yields one row
    numbered `PAGE_LEVEL_ELEMENT_NO`, so a single pass finds both valid and rejected records.
    """
    fields = [spec.schema[name] for name in columns or spec.columns]
    timestamp_cols = [field.name for field in fields if field.dataType == INSTANT]
    field_ddls = [
        f"{field.name} {'string' if field.name in timestamp_cols else field.dataType.simpleString()}"
        for field in fields
    ] + [f"{flag} boolean" for flag in flags]
    null_checks = [expr(f"element.{name} IS NULL") for name in spec.required]
    timestamp_checks = [
        expr(f"element.{name} IS NOT NULL AND {name} IS NULL")
        for name in timestamp_cols
    ]
    element_problem = first_matching_label(
        {MISSING_REQUIRED: any_of(*null_checks), BAD_TIME: any_of(*timestamp_checks)}
    )
    elements_df = (
        decode_pages(pages_df, f"{array_field} array<struct<{', '.join(field_ddls)}>>")
        .select(
            "*", posexplode_outer(f"content.{array_field}").alias("position", "element")
        )
        .filter("position IS NOT NULL OR problem IS NOT NULL")
    )
    if timestamp_cols:
        # Parse the timestamps inside a generator so that downstream filters do not re-parse them.
        timestamps = struct(
            *[parse_iso_timestamp(f"element.{name}") for name in timestamp_cols]
        )
        elements_df = elements_df.select(
            "*", inline(array(timestamps)).alias(*timestamp_cols)
        )
    return elements_df.withColumn(
        "problem", coalesce("problem", element_problem)
    ).selectExpr(
        "page_id",
        f"coalesce(position + 1, {PAGE_LEVEL_ELEMENT_NO}) AS element_no",
        "fetched_at",
        *[
            field.name if field.name in timestamp_cols else f"element.{field.name}"
            for field in fields
        ],
        *[f"coalesce(element.{flag}, false) AS {flag}" for flag in flags],
        "problem",
    )


def scan_market_pages(pages_df: DataFrame) -> DataFrame:
    """Apply `explode_page_elements` to market listings; `is_mve` marks a combination market."""
    return explode_page_elements(
        pages_df, "markets", MARKETS, EXCHANGE_MARKET_COLUMNS, flags=("is_mve",)
    )


def drop_unreadable_pages(scanned_df: DataFrame) -> DataFrame:
    """Drop the page-level rows that represent unreadable pages."""
    return scanned_df.filter(col("element_no") != PAGE_LEVEL_ELEMENT_NO)


def decode_candle_pages(
    pages_df: DataFrame, keep_incomplete: bool = False
) -> DataFrame:
    """Apply `decode_pages` to candlestick responses.

    Unless `keep_incomplete` is set, an entry or bar missing a required field invalidates its page.
    """
    decoded_df = decode_pages(pages_df, _CANDLE_BODY_SCHEMA)
    if keep_incomplete:
        return decoded_df

    def is_incomplete_bar(bar: Column) -> Column:
        end_ts = from_epoch_seconds(bar["end_period_ts"])
        return any_of(
            *map(isnull, (end_ts, bar["price"], bar["volume"], bar["open_interest"]))
        )

    def is_incomplete_entry(entry: Column) -> Column:
        return entry["market_ticker"].isNull() | exists(
            entry["candlesticks"], is_incomplete_bar
        )

    entry_problem = when(
        exists("content.markets", is_incomplete_entry), INCOMPLETE_ENTRY
    )
    return decoded_df.withColumn("problem", coalesce("problem", entry_problem))


def landed_bars(decoded_df: DataFrame) -> DataFrame:
    """Explode valid pages into one row per bar, identified by `page_id`, `entry_no` and `bar_no`.

    Responses do not include the period, so it is taken from the request.
    """
    page_cols = ["page_id", "fetched_at", "period_interval"]
    entries_df = decoded_df.filter(isnull("problem")).select(
        *page_cols, posexplode("content.markets").alias("entry_no", "entry")
    )
    bars_df = entries_df.select(
        *page_cols,
        "entry_no",
        col("entry.market_ticker").alias("ticker"),
        posexplode("entry.candlesticks").alias("bar_no", "bar"),
    )
    end_ts = from_epoch_seconds(col("bar.end_period_ts"))
    return bars_df.withColumn("end_period_ts", end_ts).selectExpr(
        "page_id",
        "fetched_at",
        "entry_no",
        "bar_no",
        "ticker",
        "period_interval",
        "end_period_ts",
        *[
            f"bar.price.{field} AS price_{field}"
            for field in ("open", "high", "low", "close")
        ],
        "bar.volume",
        "bar.open_interest",
    )


def explode_requested_tickers() -> Column:
    """Explode a request's comma-separated `market_tickers` into one row per distinct `ticker`."""
    return explode(array_distinct(split("market_tickers", ","))).alias("ticker")


def get_answered_requests(decoded_df: DataFrame) -> DataFrame:
    """Return the `ticker` and `period_interval` of every request with a valid response."""
    return decoded_df.filter(isnull("problem")).select(
        explode_requested_tickers(), "period_interval"
    )
