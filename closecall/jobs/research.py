"""Research tables derived from the store and captured market data. Reruns overwrite each table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit

from closecall.analytics.backfill import trim_to_lookback
from closecall.analytics.bars import build_bars_from_trades
from closecall.analytics.market_state import build_market_state
from closecall.operators.merge import anti_join
from closecall.schemas import CANDLESTICKS
from closecall.sources.tables import DatePartitioning, Table

log = logging.getLogger(__name__)

STORED, TAPE = "stored", "tape"


class GapRepairResult(NamedTuple):
    """The gap-filled history, with counts of markets repaired and bars added from the trade tape."""

    history: DataFrame
    n_markets: int
    n_added: int


def repair_gaps(
    markets: DataFrame, candles: DataFrame, trades: DataFrame, path: str
) -> GapRepairResult:
    """Write all bars to `path`, filling gaps in synced markets with bars rebuilt from trades.

    The backfill never reprocesses a market marked as synced. A gap is a period in the market's
    lookback window with no stored bar, priced or not. Rebuilt bars have no open interest.
    """
    synced_markets = markets.filter(isnotnull("candles_synced_at"))
    rebuilt_bars = trim_to_lookback(build_bars_from_trades(trades), synced_markets)
    gap_bars = anti_join(rebuilt_bars, candles, CANDLESTICKS.key).withColumn(
        "source", lit(TAPE)
    )
    stored_bars = candles.withColumn("source", lit(STORED))
    table = Table(
        markets.sparkSession,
        path,
        CANDLESTICKS.schema.toNullable().add("source", "string"),
        split=DatePartitioning("end_period_ts"),
        sort_by=("source", "period_interval", "ticker"),
    )
    table.replace(stored_bars.unionByName(gap_bars, allowMissingColumns=True))

    tape_bars = table.read().filter(col("source") == TAPE)
    n_markets, n_added = tape_bars.agg(count_distinct("ticker"), count("*")).first()
    log.info("repaired %d markets with %d bars from the tape", n_markets, n_added)
    return GapRepairResult(table.read(), n_markets, n_added)


def write_market_state(
    markets: DataFrame,
    trades: DataFrame,
    frames: DataFrame,
    books: DataFrame,
    path: str,
) -> DataFrame:
    """Write the output of `build_market_state` to `path` and return the written table."""
    state = build_market_state(markets, trades, frames, books)
    table = Table(
        markets.sparkSession, path, state.schema, sort_by=("minutes_before", "ticker")
    )
    table.replace(state)
    return table.read()
