"""Streaming jobs over the trades table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    max_by,
    min_by,
    struct,
    unix_micros,
)

from closecall.analytics.catalogue import with_category
from closecall.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    from_micros,
    period_end,
    period_index,
    period_start,
    add_micros,
)
from closecall.operators.asof import as_of_join_within
from closecall.operators.merge import merge_partial_aggregates, semi_join
from closecall.operators.ordered import preceding_rows_frame
from closecall.schemas import PRICE_COLUMNS, TICKER_FEED, TRADES
from closecall.session import cached
from closecall.sources.feed import filter_ticker_updates
from closecall.sources.tables import KeyedTable, Table
from closecall.sources.tape import (
    LATE_ARRIVAL_THRESHOLD,
    is_late,
    trade_sort_key,
    filter_valid_trades,
)
from closecall.streaming.base import StreamJob, upsert_aggregates, first_arrivals

# Partial aggregate of trades. `first` and `last` are trade sort keys, which make it mergeable.
_TRADE_AGG_SCHEMA = """
    first decimal(38, 0), last decimal(38, 0), price_open int, price_close int, volume bigint,
    n_trades bigint
"""


def _to_partial_aggregates(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade partial aggregate."""
    return trades.withColumn("first", trade_sort_key()).selectExpr(
        "*",
        "first AS last",
        "price AS price_open",
        "price AS price_close",
        "qty AS volume",
        "1L AS n_trades",
    )


def _merge_agg_exprs() -> dict[str, Column]:
    return {
        "first": F.min("first"),
        "last": F.max("last"),
        "price_open": min_by("price_open", "first"),
        "price_close": max_by("price_close", "last"),
        "volume": F.sum("volume"),
        "n_trades": F.sum("n_trades"),
    }


class MinuteBars(StreamJob):
    """Maintain one-minute OHLCV bars, routing late-arriving trades to `late_trades` instead."""

    name = "minute_bars"
    sources = (TRADES,)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        allowed_delay: int = LATE_ARRIVAL_THRESHOLD,
    ):
        super().__init__(spark, base_dir)
        self.allowed_delay = allowed_delay
        schema = f"ticker string, end_period_ts timestamp, price_high int, price_low int, {_TRADE_AGG_SCHEMA}"
        key_cols = ["ticker", "end_period_ts"]
        self.bars = self._open(
            KeyedTable, "bars", schema, key_cols, by_week_of="end_period_ts"
        )
        self.late_trades = self._open(
            Table, "late_trades", TRADES.schema.toDDL(), by_week_of="ts"
        )
        self.seen = self._open_ledger("trade_id", "published_at")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return filter_valid_trades(trades).withColumn(
            "end_period_ts", period_end("ts", MINUTE)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        is_late_trade = is_late(self.allowed_delay)
        price = col("price")
        high_low_cols = {"price_high": price, "price_low": price}
        high_low_aggs = {
            "price_high": F.max("price_high"),
            "price_low": F.min("price_low"),
        }
        with first_arrivals(batch, self.seen, label, by=self.bars.key) as trades:
            self.late_trades.append(trades.filter(is_late_trade), label)
            bars = _to_partial_aggregates(trades.filter(~is_late_trade)).withColumns(
                high_low_cols
            )
            upsert_aggregates(
                self.bars, bars, _merge_agg_exprs() | high_low_aggs, label
            )

    def result(self) -> DataFrame:
        return self.bars.read().select(
            *self.bars.key, *PRICE_COLUMNS, "volume", "n_trades"
        )


class CategoryVolume(StreamJob):
    """Maintain trade counts and sizes per category over sliding windows."""

    name = "category_volume"
    sources = (TRADES,)

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        market_categories: DataFrame,
        span_minutes: int = 60,
        step_minutes: int = 15,
    ):
        super().__init__(spark, base_dir)
        if span_minutes % step_minutes:
            raise ValueError("span_minutes must be a multiple of step_minutes")
        self.categorised = market_categories
        self.span_minutes = span_minutes
        self.step_minutes = step_minutes
        # Wrap the category in a struct so that a null (unknown) category can be part of the key.
        schema = """
            topic struct<category string>, span_start timestamp, n_trades bigint, contracts bigint,
            largest_qty bigint
        """
        key_cols = ["topic", "span_start"]
        self.spans = self._open(
            KeyedTable, "spans", schema, key_cols, by_week_of="span_start"
        )
        self.seen = self._open_ledger("trade_id", "published_at")

    def prepare(self, trades: DataFrame) -> DataFrame:
        return filter_valid_trades(trades).select(
            "trade_id", "published_at", "ticker", "ts", "qty"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        merge_exprs = {
            "n_trades": F.sum("n_trades"),
            "contracts": F.sum("contracts"),
            "largest_qty": F.max("largest_qty"),
        }
        step_start = period_start("ts", self.step_minutes * MINUTE)
        window = F.window(
            "step", f"{self.span_minutes} minutes", f"{self.step_minutes} minutes"
        )
        with first_arrivals(batch, self.seen, label, by=self.seen.key) as trades:
            # Pre-aggregate per step so that only the totals are replicated into each window.
            window_aggs = (
                with_category(trades, self.categorised)
                .groupBy(struct("category").alias("topic"), step_start.alias("step"))
                .agg(
                    count("*").alias("n_trades"),
                    F.sum("qty").alias("contracts"),
                    F.max("qty").alias("largest_qty"),
                )
                .withColumn("span_start", window["start"])
            )
            upsert_aggregates(self.spans, window_aggs, merge_exprs, label)

    def result(self) -> DataFrame:
        return self.spans.read().select("topic.category", *self.spans.columns[1:])


class TradingBursts(StreamJob):
    """Sessionize each market's trades into bursts with no gap longer than `max_pause`.

    Trades in the same `max_pause`-long period always belong to one burst, so they are
    pre-aggregated. The sessionization window then sees at most two rows per period, regardless of
    trade volume. Stored bursts are included as partial aggregates, so a late trade can merge two.
    """

    name = "trading_bursts"
    sources = (TRADES,)

    def __init__(
        self, spark: SparkSession, base_dir: str, max_pause: int = 30 * MINUTE
    ):
        super().__init__(spark, base_dir)
        self.max_pause = max_pause
        schema = (
            f"ticker string, first_ts timestamp, last_ts timestamp, {_TRADE_AGG_SCHEMA}"
        )
        key_cols = ["ticker", "last_ts"]
        self.bursts = self._open(
            KeyedTable, "bursts", schema, key_cols, by_week_of="last_ts"
        )
        self.seen = self._open_ledger("trade_id", "published_at")

    def prepare(self, trades: DataFrame) -> DataFrame:
        period = period_index("ts", self.max_pause)
        return (
            filter_valid_trades(trades).drop("taker_side").withColumn("period", period)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with first_arrivals(batch, self.seen, label, by=["ticker", "period"]) as trades:
            min_ts_micros = trades.agg(unix_micros(F.min("ts"))).first()[0]
            if min_ts_micros is None:
                return
            recent_bursts = self.bursts.read_since(
                from_micros(min_ts_micros - self.max_pause)
            )
            stored_bursts = semi_join(
                recent_bursts, trades.select("ticker").distinct(), ["ticker"]
            )
            self.bursts.exchange(
                stored_bursts, self._link(trades, stored_bursts), label
            )

    def _link(self, trades: DataFrame, stored_bursts: DataFrame) -> DataFrame:
        merge_exprs = _merge_agg_exprs() | {
            "first_ts": F.min("first_ts"),
            "last_ts": F.max("last_ts"),
        }
        ts = col("ts")
        trade_aggs = _to_partial_aggregates(trades).withColumns(
            {"first_ts": ts, "last_ts": ts}
        )
        partials = (
            merge_partial_aggregates(trade_aggs, ["ticker", "period"], merge_exprs)
            .drop("period")
            .unionByName(stored_bursts)
        )
        window = Window.partitionBy("ticker").orderBy("first_ts", "first")
        prev_end_ts = F.max("last_ts").over(preceding_rows_frame(window))
        sessionized = partials.withColumn(
            "pause", elapsed_micros(prev_end_ts, "first_ts")
        ).withColumn("burst_no", count_if(col("pause") > self.max_pause).over(window))
        return merge_partial_aggregates(
            sessionized, ["ticker", "burst_no"], merge_exprs
        )

    def result(self) -> DataFrame:
        return self.bursts.read().selectExpr(
            "ticker",
            "first_ts",
            "last_ts",
            "n_trades",
            "volume AS contracts",
            "price_close - price_open AS price_change",
        )


class QuotedTrades(StreamJob):
    """As-of join each trade to the latest quote that is at most `tolerance` older.

    Spark's stream-stream outer join requires a watermark and would drop late data. This job writes
    each trade immediately, matched or not, and rejoins it if a relevant quote arrives later.
    """

    name = "quoted_trades"
    sources = (TRADES, TICKER_FEED)

    _TRADE = ("trade_id", "ticker", "ts", "price")

    def __init__(
        self, spark: SparkSession, base_dir: str, tolerance: int = 60 * SECOND
    ):
        super().__init__(spark, base_dir)
        self.tolerance = tolerance
        quote_schema = "ticker string, quote_time timestamp, frame_id bigint, yes_bid int, yes_ask int"
        match_schema = """
            trade_id bigint, ticker string, ts timestamp, price int, quote_time timestamp,
            yes_bid int, yes_ask int
        """
        self.quotes = self._open(Table, "quotes", quote_schema, by_week_of="quote_time")
        self.matches = self._open(
            KeyedTable, "matches", match_schema, ["trade_id"], by_week_of="ts"
        )

    def prepare(self, trades: DataFrame, frames: DataFrame) -> DataFrame:
        quotes = (
            filter_ticker_updates(frames)
            .filter(isnotnull("yes_bid") & isnotnull("yes_ask"))
            .withColumnRenamed("event_time", "quote_time")
            .select(self.quotes.columns)
        )
        valid_trades = filter_valid_trades(trades).select(*self._TRADE)
        return valid_trades.unionByName(quotes, allowMissingColumns=True)

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            new_quotes = batch.filter(isnotnull("frame_id"))
            self.quotes.append(new_quotes, label)
            trades = batch.filter(isnotnull("trade_id")).select(*self._TRADE)
            trades = trades.unionByName(self._stored_trades_after(new_quotes))
            quotes = self.quotes.read_near(trades, "ts", self.tolerance)
            matches = as_of_join_within(
                trades.distinct(), "ts", quotes, "quote_time", self.tolerance
            )
            self.matches.upsert(matches, label)

    def _stored_trades_after(self, quotes: DataFrame) -> DataFrame:
        """Return stored trades in the same period as any of `quotes`, or in the next period."""
        range_bounds = explode(
            array("quote_time", add_micros("quote_time", self.tolerance))
        )
        period = period_index("ts", self.tolerance)
        affected_periods = quotes.select("ticker", range_bounds.alias("ts")).withColumn(
            "period", period
        )
        stored_trades = self.matches.read_near(affected_periods).withColumn(
            "period", period
        )
        join_keys = ["ticker", "period"]
        return semi_join(
            stored_trades, affected_periods.select(*join_keys).distinct(), join_keys
        ).select(*self._TRADE)

    def result(self) -> DataFrame:
        return self.matches.read()
