"""Streaming jobs that consume the live ticker feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    spark_partition_id,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from closecall.analytics.forecasts import get_market_outcomes
from closecall.functions.literals import explode_values
from closecall.functions.prices import mean_squared_error, miss
from closecall.functions.times import SECOND, elapsed_micros, floor_div
from closecall.horizons import HORIZON_MINUTES
from closecall.operators.asof import AsOfLookup, match_before_close, explode_matches
from closecall.operators.joins import BROADCAST_ROW_LIMIT
from closecall.operators.merge import (
    anti_join,
    merge_partial_aggregates,
    latest_per_key,
    semi_join,
)
from closecall.operators.ordered import (
    with_even_slices,
    max_before,
    with_running_aggregates,
)
from closecall.operators.ranges import INT64_MAX, INT64_MIN, subtract_from_ranges
from closecall.schemas import TICKER_FEED
from closecall.session import cached
from closecall.sources.feed import (
    QUOTE_COLUMNS,
    decode_frames,
    is_valid_quote,
    filter_ticker_updates,
)
from closecall.sources.tables import KeyedTable, Table
from closecall.streaming.base import (
    StreamJob,
    upsert_aggregates,
    first_arrivals,
    select_new_rows,
)

_QUOTE_SCHEMA = (
    "price int, yes_bid int, yes_ask int, volume bigint, open_interest bigint"
)


class FeedArchive(StreamJob):
    """Archives deduplicated, decoded frames and passes each batch's new frames to `handler`.

    The handler runs before the frames are written, so delivery is at-least-once: it receives a
    batch again if the job stops between the two steps.
    """

    name = "feed_archive"
    sources = (TICKER_FEED,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        handler: Callable[[DataFrame], None] | None = None,
    ):
        super().__init__(spark, folder)
        self.handler = handler
        schema = f"""
            frame_id bigint, connection_id bigint, received_at timestamp, is_readable boolean,
            message_type string, seq bigint, ticker string, {_QUOTE_SCHEMA}, event_time timestamp,
            raw_message string
        """
        self.frames = self._open(
            Table, "frames", schema, ["frame_id"], by_week_of="received_at"
        )

    def prepare(self, frames: DataFrame) -> DataFrame:
        return frames

    def process(self, batch: DataFrame, label: str) -> None:
        new_frames = decode_frames(select_new_rows(batch, self.frames))
        if self.handler is None:
            self.frames.append(new_frames, label)
            return
        with cached(new_frames):
            self.handler(new_frames)
            self.frames.append(new_frames, label)

    def result(self) -> DataFrame:
        """Return the decoded frames. Malformed payloads are kept in `frames` as `raw_message`."""
        return self.frames.read().drop("raw_message")


class LatestQuotes(StreamJob):
    """Maintains each market's latest update by event time, along with its update count."""

    name = "latest_quotes"
    sources = (TICKER_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quote_type = f"struct<event_time timestamp, frame_id bigint, {_QUOTE_SCHEMA}>"
        schema = f"ticker string, current {quote_type}, n_updates bigint"
        self.quotes = self._open(KeyedTable, "quotes", schema, ["ticker"])
        self.seen = self._open_ledger("frame_id", "received_at")

    def prepare(self, frames: DataFrame) -> DataFrame:
        return filter_ticker_updates(frames).select(
            "frame_id", "received_at", "ticker", "event_time", *QUOTE_COLUMNS
        )

    def process(self, batch: DataFrame, label: str) -> None:
        quote = struct("event_time", "frame_id", *QUOTE_COLUMNS)
        merge_exprs = {"current": F.max("current"), "n_updates": F.sum("n_updates")}
        with first_arrivals(batch, self.seen, label) as updates:
            partials = updates.withColumns({"current": quote, "n_updates": lit(1)})
            upsert_aggregates(self.quotes, partials, merge_exprs, label)

    def result(self) -> DataFrame:
        return (
            self.quotes.read()
            .select("ticker", "current.*", "n_updates")
            .drop("frame_id")
        )


class FeedGaps(StreamJob):
    """Tracks the ranges of missing sequence numbers for each connection.

    A new connection starts with the full range missing, and each batch subtracts the numbers it
    contains. The two open-ended ranges stay in the table to handle numbers outside the observed
    range, but are not reported as gaps.
    """

    name = "feed_gaps"
    sources = (TICKER_FEED,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "connection_id bigint, first bigint, last bigint"
        self.missing = self._open(
            KeyedTable, "missing", schema, ["connection_id", "first"]
        )

    def prepare(self, frames: DataFrame) -> DataFrame:
        return (
            decode_frames(frames)
            .filter(isnotnull("seq"))
            .select("connection_id", "seq")
        )

    def process(self, batch: DataFrame, label: str) -> None:
        key = ["connection_id"]
        connections = batch.select(*key).distinct()
        existing_ranges = semi_join(self.missing.read(), connections, key)
        initial_ranges = anti_join(connections, existing_ranges, key).withColumns(
            {"first": lit(INT64_MIN), "last": lit(INT64_MAX)}
        )
        with cached(batch):
            remaining_ranges = subtract_from_ranges(
                existing_ranges.unionByName(initial_ranges), batch, key, "seq"
            )
            self.missing.exchange(existing_ranges, remaining_ranges, label)

    def result(self) -> DataFrame:
        first, last = col("first"), col("last")
        gaps = self.missing.read().filter((first > INT64_MIN) & (last < INT64_MAX))
        return gaps.select(
            "connection_id",
            first.alias("first_missing"),
            last.alias("last_missing"),
            (last - first + 1).alias("n_missing"),
        )


class PriceJumps(StreamJob):
    """Emits an alert when a price differs from the previous one by at least `min_jump` cents.

    Updates are processed in `frame_id` order, ignoring any whose event time precedes that of an
    earlier frame. The last accepted update is therefore the maximum by (event time, frame id),
    computed as a running maximum within a batch and stored as one row per market between batches.
    Files may arrive out of order: if a new frame precedes the stored row, that market's alerts are
    recomputed from the new frame onward.
    """

    name = "price_jumps"
    sources = (TICKER_FEED,)

    _ORDER = ("event_time", "frame_id")

    def __init__(self, spark: SparkSession, folder: str, min_jump: int = 10):
        super().__init__(spark, folder)
        self.min_jump = min_jump
        base_schema = "frame_id bigint, ticker string, event_time timestamp"
        self.accepted = self._open(
            KeyedTable, "accepted", f"{base_schema}, price int", ["ticker"]
        )
        alert_schema = (
            f"{base_schema}, previous_price int, price int, seconds_since bigint"
        )
        self.alerts = self._open(
            KeyedTable, "alerts", alert_schema, ["frame_id"], by_week_of="event_time"
        )
        update_schema = f"{base_schema}, price int, received_at timestamp"
        self.updates = self._open(
            Table, "updates", update_schema, ["frame_id"], by_week_of="received_at"
        )

    def prepare(self, frames: DataFrame) -> DataFrame:
        return (
            filter_ticker_updates(frames)
            .filter(isnotnull("price"))
            .select(self.updates.columns)
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with first_arrivals(batch, self.updates, label) as new_updates:
            first_new_ids = new_updates.groupBy("ticker").agg(
                F.min("frame_id").alias("first_new")
            )
            prior_updates = self.accepted.read().join(first_new_ids, "ticker")
            needs_replay = col("frame_id") > col("first_new")
            out_of_order_tickers = prior_updates.filter(needs_replay).select(
                "ticker", "first_new"
            )
            stale_alerts = None
            if not out_of_order_tickers.isEmpty():
                stored_updates = (
                    self.updates.read()
                    .drop("received_at")
                    .join(out_of_order_tickers, "ticker")
                )
                resume_points = latest_per_key(
                    stored_updates.filter(~needs_replay), ["ticker"], self._ORDER
                )
                replayed_updates = resume_points.unionByName(
                    stored_updates.filter(needs_replay)
                )
                prior_updates = prior_updates.filter(~needs_replay).unionByName(
                    replayed_updates
                )
                stale_alerts = (
                    self.alerts.read()
                    .join(out_of_order_tickers, "ticker")
                    .filter(needs_replay)
                )

            updates = new_updates.drop("received_at").unionByName(
                prior_updates.drop("first_new")
            )
            history = with_even_slices(updates, ["ticker", "frame_id"])
            if stale_alerts is None:
                self.alerts.upsert(self._alerts_in(history), label)
            else:
                self.alerts.exchange(stale_alerts, self._alerts_in(history), label)
            self.accepted.upsert(
                latest_per_key(history, ["ticker"], self._ORDER), label
            )

    def _alerts_in(self, history: DataFrame) -> DataFrame:
        previous = max_before(struct(*self._ORDER, "price"))
        with_previous = with_running_aggregates(
            history, ["ticker"], ["frame_id"], previous=previous
        ).withColumns(
            {
                "previous_price": col("previous.price"),
                "seconds_since": floor_div(
                    elapsed_micros("previous.event_time", "event_time"), SECOND
                ),
            }
        )
        jump = F.abs(col("price").cast("long") - col("previous_price"))
        return with_previous.filter(
            (col("seconds_since") >= 0) & (jump >= self.min_jump)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveAccuracy(StreamJob):
    """Maintains the Brier score for each horizon, using mid quotes as forecasts.

    A streaming aggregation holds one quote per market and horizon, so its state is bounded by the
    number of markets, needs no watermark, and is unaffected by duplicate frames. Up to
    `broadcast_limit` markets are broadcast; above that, a salted shuffle join spreads each ticker
    over `n_salts` tasks. The first start snapshots `markets` into the job's folder, and restarts
    reuse that snapshot because the state depends on it. To score different or corrected markets,
    replay the feed into a new folder.
    """

    name = "live_accuracy"
    sources = (TICKER_FEED,)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        markets: DataFrame,
        minutes_before: Sequence[int] = HORIZON_MINUTES,
        n_salts: int = 16,
        broadcast_limit: int = BROADCAST_ROW_LIMIT,
    ):
        super().__init__(spark, folder)
        self.markets = markets
        self.minutes_before = minutes_before
        self.n_salts = n_salts
        self.broadcast_limit = broadcast_limit
        forecast_schema = "ticker string, outcome int, matches array<double>"
        outcome_schema = "ticker string, close_time timestamp, outcome int"
        totals_schema = (
            "minutes_before int, squared_miss decimal(38, 2), n_markets bigint"
        )
        self.subjects = self._open(Table, "subjects", outcome_schema)
        self.forecasts = self._open(
            KeyedTable, "forecasts", forecast_schema, ["ticker"]
        )
        self.report = self._open(
            Table, "report", f"{totals_schema}, brier_score double"
        )

    def start(self, *streams: DataFrame, **options) -> StreamingQuery:
        if not self.subjects.exists():
            self.subjects.replace(get_market_outcomes(self.markets))
        return super().start(*streams, **options)

    def prepare(self, frames: DataFrame) -> DataFrame:
        mid = (col("yes_bid").cast("long") + col("yes_ask")) / 2
        quotes = (
            filter_ticker_updates(frames)
            .filter(is_valid_quote())
            .select("ticker", "event_time", "frame_id", mid.alias("mid"))
        )
        lookups = [
            AsOfLookup(m, "mid", "struct(event_time, frame_id)")
            for m in self.minutes_before
        ]
        outcomes = self.subjects.read()
        if outcomes.count() <= self.broadcast_limit:
            return match_before_close(
                broadcast(outcomes), quotes, "event_time", lookups
            )
        # Spark's size estimate ignores the exploded rows, so it would broadcast without the hint.
        salted_outcomes = outcomes.withColumn(
            "salt", explode_values(range(self.n_salts), "int")
        ).hint("merge")
        # Salt by partition id so a ticker's quotes from one input task aggregate to a single row.
        salted_quotes = quotes.withColumn("salt", spark_partition_id() % self.n_salts)
        return match_before_close(
            salted_outcomes, salted_quotes, "event_time", lookups, salt="salt"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch) as new_forecasts:
            # Spark commits aggregation state only if the whole batch is consumed, even on a replay.
            new_forecasts.count()
            old_forecasts = semi_join(self.forecasts.read(), new_forecasts, ["ticker"])
            partials = (
                self.report.read()
                .drop("brier_score")
                .unionByName(self._contributions(new_forecasts, sign=1))
                .unionByName(self._contributions(old_forecasts, sign=-1))
            )
            merge_exprs = {name: F.sum(name) for name in ("squared_miss", "n_markets")}
            score = mean_squared_error(
                col("squared_miss").cast("double"), col("n_markets")
            )
            report = merge_partial_aggregates(
                partials, ["minutes_before"], merge_exprs
            ).withColumn("brier_score", score)
            # Write the report first, because it depends on the forecasts that this batch replaces.
            self.report.replace(report, label)
            self.forecasts.upsert(new_forecasts, label)

    def _contributions(self, forecasts: DataFrame, sign: int) -> DataFrame:
        """Return signed contributions to the report totals, using decimals for exact retraction."""
        error_cents = miss("mid").cast("decimal(12, 1)")
        return explode_matches(forecasts, self.minutes_before, "mid").select(
            "minutes_before",
            (error_cents * error_cents * sign).alias("squared_miss"),
            lit(sign).alias("n_markets"),
        )

    def result(self) -> DataFrame:
        return self.report.read().select("minutes_before", "brier_score", "n_markets")
