"""DuckDB batch reference queries for the streaming plans' output after processing all input."""

from closecall.plans.shared_sql import (
    BAR_COLUMNS,
    BOOKS,
    CATEGORIES,
    FRAMES,
    HORIZONS,
    IS_LATEST_LISTING,
    IS_PENDING,
    LANDED_BARS,
    LISTINGS,
    CLEAN_TRADES,
    UPSERTED_MARKETS,
)

MARKET_SYNC_STREAM = f"""
WITH {LISTINGS}, winners AS (SELECT * FROM offered QUALIFY {IS_LATEST_LISTING}), {UPSERTED_MARKETS}
SELECT * FROM upserted
"""

CANDLE_BACKFILL_STREAM = f"""
WITH {LANDED_BARS}
SELECT {BAR_COLUMNS}
FROM landed_bars ANTI JOIN candlesticks USING (ticker, period_interval, end_period_ts)
WHERE ticker IN (SELECT ticker FROM markets WHERE {IS_PENDING})
QUALIFY row_number() OVER (
    PARTITION BY ticker, period_interval, end_period_ts ORDER BY page_id, entry_no, bar_no) = 1
"""

TICKER_FEED_INGEST = f"WITH {FRAMES} SELECT * FROM frames"

STREAM_LATEST_QUOTES = f"""
WITH {FRAMES}
SELECT ticker, event_time, price, yes_bid, yes_ask, volume, open_interest,
       count(*) OVER (PARTITION BY ticker) AS n_updates
FROM updates
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY event_time DESC, frame_id DESC) = 1
"""

STREAM_FEED_GAPS = f"""
WITH {FRAMES}
SELECT connection_id, seq + 1 AS first_missing,
       lead(seq) OVER (PARTITION BY connection_id ORDER BY seq) - 1 AS last_missing,
       last_missing - first_missing + 1 AS n_missing
FROM frames WHERE seq IS NOT NULL QUALIFY n_missing > 0
"""

STREAM_PRICE_JUMPS = f"""
WITH {FRAMES},
accepted AS (
    SELECT * FROM updates WHERE price IS NOT NULL
    QUALIFY event_time = max(event_time) OVER (PARTITION BY ticker ORDER BY frame_id))
SELECT frame_id, ticker, event_time, lag(price) OVER arrival AS previous_price, price,
       (epoch(event_time) - epoch(lag(event_time) OVER arrival))::BIGINT AS seconds_since
FROM accepted
WINDOW arrival AS (PARTITION BY ticker ORDER BY frame_id)
QUALIFY abs(price - previous_price) >= 10
"""

STREAM_LIVE_BRIER = f"""
WITH {HORIZONS}, {FRAMES},
latest AS (
    SELECT minutes_before, (yes_bid + yes_ask) / 200 AS forecast, (result = 'yes')::INT AS outcome
    FROM markets JOIN updates USING (ticker)
    JOIN horizons ON event_time <= close_time - to_minutes(minutes_before)
    WHERE result IS NOT NULL AND yes_bid < yes_ask
    QUALIFY row_number() OVER (
        PARTITION BY ticker, minutes_before ORDER BY event_time DESC, frame_id DESC) = 1)
SELECT minutes_before, avg(pow(forecast - outcome, 2)) AS brier_score, count(*) AS n_markets
FROM latest GROUP BY minutes_before
"""

STREAM_TRADE_CANDLES = f"""
WITH {CLEAN_TRADES}
SELECT ticker, to_timestamp((epoch_us(ts) // 60000000 + 1) * 60) AS end_period_ts,
       first(price ORDER BY ts, trade_id) AS price_open,
       max(price) AS price_high, min(price) AS price_low,
       last(price ORDER BY ts, trade_id) AS price_close,
       sum(qty)::BIGINT AS volume, count(*) AS n_trades
FROM tape WHERE published_at <= ts + to_minutes(10) GROUP BY ticker, end_period_ts
"""

STREAM_CATEGORY_VOLUME = f"""
WITH {CLEAN_TRADES}, {CATEGORIES},
spanned AS (
    SELECT category, qty,
           to_timestamp((epoch_us(ts) // 900000000 - unnest([0, 1, 2, 3])) * 900) AS span_start
    FROM tape LEFT JOIN categories USING (ticker))
SELECT category, span_start, count(*) AS n_trades, sum(qty)::BIGINT AS contracts,
       max(qty) AS largest_qty
FROM spanned GROUP BY ALL
"""

STREAM_TRADING_BURSTS = f"""
WITH {CLEAN_TRADES},
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY ticker ORDER BY ts, trade_id)
                            + to_minutes(30), true)::INT AS starts
    FROM tape),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY ticker ORDER BY ts, trade_id) AS burst FROM marked)
SELECT ticker, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_trades,
       sum(qty)::BIGINT AS contracts,
       last(price ORDER BY ts, trade_id) - first(price ORDER BY ts, trade_id) AS price_change
FROM numbered GROUP BY ticker, burst
"""

STREAM_TRADES_WITH_QUOTES = f"""
WITH {CLEAN_TRADES}, {FRAMES},
quotes AS (
    FROM updates WHERE yes_bid IS NOT NULL AND yes_ask IS NOT NULL
    QUALIFY frame_id = max(frame_id) OVER (PARTITION BY ticker, event_time)),
matches AS (
    SELECT trade_id, event_time AS quote_time, yes_bid, yes_ask
    FROM tape t ASOF JOIN quotes q ON t.ticker = q.ticker AND t.ts >= q.event_time
    WHERE event_time >= ts - to_seconds(60))
SELECT trade_id, ticker, ts, price, quote_time, yes_bid, yes_ask
FROM tape LEFT JOIN matches USING (trade_id)
"""

ORDERBOOK_SNAPSHOT_INGEST = f"""
WITH {BOOKS},
winners AS (
    SELECT ticker, captured_at, max(snapshot_id) AS snapshot_id
    FROM orderbook_snapshots GROUP BY ALL)
SELECT ticker, captured_at, snapshot_id, side, price, sum(qty)::BIGINT AS qty,
       (row_number() OVER (PARTITION BY snapshot_id, side ORDER BY price DESC))::INT AS level_no
FROM winners JOIN levels USING (snapshot_id)
GROUP BY ticker, captured_at, snapshot_id, side, price
"""
