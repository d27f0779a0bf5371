"""Joins and lookups across the hierarchy of series, events and markets."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from closecall.functions.conditions import first_matching_label, matches_filter


def map_events_to_series(events: DataFrame) -> DataFrame:
    """Map each `event_ticker` to its `series_ticker`. Repeated event rows are exact duplicates."""
    return events.select("event_ticker", "series_ticker").distinct()


def categorise(markets: DataFrame, events: DataFrame, series: DataFrame) -> DataFrame:
    """Overwrite each market's `series_ticker` and `category` from the catalog; null if unknown."""
    return (
        markets.drop("series_ticker", "category")
        .join(map_events_to_series(events), "event_ticker", "left")
        .join(series.select("series_ticker", "category"), "series_ticker", "left")
        .select(markets.columns)
    )


def with_category(df: DataFrame, categorized_markets: DataFrame) -> DataFrame:
    """Add the `category` of each row's ticker; null if the market or its category is unknown.

    Uses a shuffle hash join that builds on the markets and streams `df`. A sort-merge join would
    buffer all rows of the hottest ticker, which compress too well for Spark to detect and split
    the skewed partition in time.
    """
    categories = categorized_markets.select("ticker", "category").hint("shuffle_hash")
    return df.join(categories, "ticker", "left")


def get_event_records(
    events: DataFrame, event_tickers: str | Collection[str] | None = None
) -> DataFrame:
    """Return deduplicated event records, optionally filtered to `event_tickers`."""
    return events.filter(matches_filter("event_ticker", event_tickers)).distinct()


def get_series_records(
    series: DataFrame, series_tickers: str | Collection[str] | None = None
) -> DataFrame:
    """Return series records, optionally filtered to `series_tickers`."""
    return series.filter(matches_filter("series_ticker", series_tickers))


def get_catalogue_records(
    event_keys: DataFrame, events: DataFrame, series: DataFrame
) -> DataFrame:
    """Return the full event and series records for each distinct `event_ticker` in `event_keys`.

    `event_found` and `series_found` show which joins matched. Unmatched records have null columns.
    """

    def with_found_flag(df: DataFrame, entity: str) -> DataFrame:
        renamed = df.withColumnRenamed("title", f"{entity}_title")
        return renamed.select(lit(True).alias(f"{entity}_found"), "*")

    event_lookup = with_found_flag(get_event_records(events), "event")
    series_lookup = with_found_flag(get_series_records(series), "series")
    return (
        event_keys.select("event_ticker")
        .distinct()
        .join(event_lookup, "event_ticker", "left")
        .join(series_lookup, "series_ticker", "left")
        .fillna(False, ["event_found", "series_found"])
        .select(
            *dict.fromkeys(
                ["event_ticker", *event_lookup.columns, *series_lookup.columns]
            )
        )
    )


def look_up(
    tickers: DataFrame, markets: DataFrame, events: DataFrame, series: DataFrame
) -> DataFrame:
    """Look up the market, event and series of each distinct `ticker`.

    `first_missing` names the first of the three that was not found.
    """

    def build_lookup(df: DataFrame, entity: str, *columns: str) -> DataFrame:
        renamed = df.select(*columns).withColumnRenamed("title", f"{entity}_title")
        return renamed.withColumn(f"has_{entity}", lit(True))

    market_lookup = build_lookup(markets, "market", "ticker", "status", "event_ticker")
    event_lookup = build_lookup(
        events, "event", "event_ticker", "title", "series_ticker"
    ).distinct()
    series_lookup = build_lookup(series, "series", "series_ticker", "title")
    first_missing = first_matching_label(
        {entity: isnull(f"has_{entity}") for entity in ("market", "event", "series")}
    )
    return (
        tickers.select("ticker")
        .distinct()
        .join(market_lookup, "ticker", "left")
        .join(event_lookup, "event_ticker", "left")
        .join(series_lookup, "series_ticker", "left")
        .select(
            "ticker",
            "status",
            "event_ticker",
            "event_title",
            "series_ticker",
            "series_title",
            first_missing.alias("first_missing"),
        )
    )
