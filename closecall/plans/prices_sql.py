"""DuckDB reference queries for the exact (non-approximate) price and trade plans."""

from closecall.plans.shared_sql import (
    BOOKS,
    FRAMES,
    HORIZONS,
    PRICED_HOURS,
    CLEAN_TRADES,
)

BUILD_CANDLES = f"""
WITH {CLEAN_TRADES}
SELECT ticker, period_interval,
       to_timestamp((epoch_us(ts) // 60000000 // period_interval + 1) * period_interval * 60)
           AS end_period_ts,
       first(price ORDER BY ts, trade_id) AS price_open,
       max(price) AS price_high, min(price) AS price_low,
       last(price ORDER BY ts, trade_id) AS price_close,
       sum(qty)::BIGINT AS volume, count(*) AS n_trades
FROM (SELECT *, unnest([1, 60, 1440]) AS period_interval FROM tape)
GROUP BY ticker, period_interval, end_period_ts
"""

RESAMPLE_CANDLES = """
WITH sources AS (
    SELECT * EXCLUDE (period_interval, end_period_ts), end_period_ts AS ended,
           if(period_interval = 1, 60, 1440) AS target
    FROM candlesticks WHERE period_interval IN (1, 60))
SELECT ticker, target AS period_interval,
       to_timestamp(((epoch_us(ended) - 1) // 60000000 // target + 1) * target * 60)
           AS end_period_ts,
       first(price_open ORDER BY ended) FILTER (price_open IS NOT NULL) AS price_open,
       max(price_high) AS price_high, min(price_low) AS price_low,
       last(price_close ORDER BY ended) FILTER (price_close IS NOT NULL) AS price_close,
       sum(volume)::BIGINT AS volume,
       last(open_interest ORDER BY ended) AS open_interest,
       count(*) AS n_source_bars
FROM sources GROUP BY ticker, target, end_period_ts
"""

CANDLE_TRADE_RECONCILIATION = f"""
WITH {CLEAN_TRADES}
SELECT c.ticker, end_period_ts, c.volume AS bar_volume,
       coalesce(sum(qty), 0)::BIGINT AS trade_volume, c.price_close AS bar_close,
       last(price ORDER BY ts, trade_id) AS trade_close
FROM candlesticks c
LEFT JOIN tape t
  ON t.ticker = c.ticker AND epoch_us(ts) // 3600000000 + 1 = epoch_us(end_period_ts) // 3600000000
WHERE period_interval = 60 AND epoch_us(end_period_ts) % 3600000000 = 0
GROUP BY c.ticker, end_period_ts, bar_volume, bar_close
HAVING bar_volume <> trade_volume OR bar_close IS DISTINCT FROM trade_close
"""

HOURLY_PRICE_GRID = f"""
WITH {PRICED_HOURS},
grid AS (
    SELECT ticker, close_time,
           to_timestamp((epoch_us(close_time) // 3600000000 - unnest(range(122))) * 3600) AS grid_ts
    FROM markets)
SELECT g.ticker, grid_ts, price_close AS price, end_period_ts AS price_ts,
       price_ts < grid_ts AS is_carried
FROM grid g ASOF JOIN priced_hours b ON g.ticker = b.ticker AND g.grid_ts >= b.end_period_ts
WHERE grid_ts >= close_time - to_hours(120)
"""

REALISED_VOLATILITY = """
WITH moves AS (
    SELECT ticker, period_interval,
           price_close::BIGINT - lag(price_close) OVER history AS change,
           max(price_close::BIGINT) OVER history - price_close AS fall
    FROM candlesticks WHERE price_close IS NOT NULL
    WINDOW history AS (PARTITION BY ticker, period_interval ORDER BY end_period_ts))
SELECT ticker, period_interval, count(*) AS n_changes, sqrt(sum(change * change)) AS volatility,
       max(abs(change)) AS max_jump, max(fall) AS max_drawdown
FROM moves WHERE change IS NOT NULL GROUP BY ALL
"""

SIBLING_COMOVEMENT = f"""
WITH {PRICED_HOURS},
compared AS (
    SELECT event_ticker, ticker, price_close,
           avg(price_close) OVER siblings AS sibling_price, count(*) OVER siblings AS n_siblings
    FROM priced_hours JOIN markets USING (ticker)
    WINDOW siblings AS (
        PARTITION BY event_ticker, end_period_ts ORDER BY ticker
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT event_ticker, ticker, count(*) AS n_hours, avg(n_siblings) AS mean_siblings,
       CASE WHEN count(DISTINCT price_close) > 1 AND count(DISTINCT sibling_price) > 1
            THEN corr(price_close, sibling_price) END AS correlation
FROM compared WHERE n_siblings > 0 GROUP BY event_ticker, ticker HAVING n_hours >= 10
"""

PRICE_CONVERGENCE_TIME = f"""
WITH {CLEAN_TRADES},
judged AS (
    SELECT ticker, ts, close_time,
           bool_and(if(result = 'yes', price >= 90, price <= 10))
               OVER (PARTITION BY ticker ORDER BY ts DESC) AS stays_right
    FROM markets JOIN tape USING (ticker) WHERE result IN ('yes', 'no') AND ts <= close_time)
SELECT ticker, count(*) AS n_trades, min(ts) FILTER (stays_right) AS converged_at,
       (epoch_us(close_time) - epoch_us(converged_at)) // 1000000 AS lead_seconds
FROM judged GROUP BY ticker, close_time
"""

TAKER_RETURNS_BY_PRICE = f"""
WITH {CLEAN_TRADES},
bought AS (
    SELECT taker_side, qty, if(taker_side = 'yes', price, 100 - price) AS paid,
           if(taker_side = result, 100, 0) AS received
    FROM tape JOIN markets USING (ticker)
    WHERE taker_side IN ('yes', 'no') AND result IN ('yes', 'no'))
SELECT taker_side, paid // 5 * 5 AS cost_band, count(*) AS n_trades, sum(qty)::BIGINT AS contracts,
       sum(paid * qty)::BIGINT AS cost_cents, sum(received * qty)::BIGINT AS payout_cents,
       (payout_cents - cost_cents) / cost_cents AS mean_return
FROM bought GROUP BY taker_side, cost_band
"""

TRADE_MARKOUTS = f"""
WITH {CLEAN_TRADES},
prints AS (SELECT ticker, ts, arg_max(price, trade_id) AS later FROM tape GROUP BY ticker, ts),
measured AS (
    SELECT *, unnest([1, 5, 60]) AS lag_minutes FROM tape WHERE taker_side IN ('yes', 'no'))
SELECT t.ticker, lag_minutes, count(*) AS n_trades, sum(qty)::BIGINT AS contracts,
       sum(if(taker_side = 'yes', later - price, price - later) * qty)::BIGINT AS markout_cents
FROM measured t ASOF JOIN prints p ON t.ticker = p.ticker AND t.ts + to_minutes(lag_minutes) >= p.ts
GROUP BY ALL
"""

TRAILING_VWAP = f"""
WITH {CLEAN_TRADES}
SELECT trade_id, ticker, ts, count(*) OVER past AS n_trades,
       (sum(qty) OVER past)::BIGINT AS contracts, sum(price * qty) OVER past / contracts AS vwap
FROM tape
WINDOW past AS (
    PARTITION BY ticker ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND CURRENT ROW)
"""

POINT_IN_TIME_MARKET_STATE = f"""
WITH {HORIZONS}, {CLEAN_TRADES}, {FRAMES}, {BOOKS},
moments AS (
    SELECT ticker, minutes_before, (result = 'yes')::INT AS outcome,
           close_time - to_minutes(minutes_before) AS cutoff
    FROM markets, horizons WHERE result IS NOT NULL AND close_time IS NOT NULL),
traded AS (
    SELECT ticker, minutes_before, last(price ORDER BY ts, trade_id) AS last_price,
           sum(qty)::BIGINT AS traded_volume
    FROM moments JOIN tape USING (ticker)
    WHERE ts <= cutoff AND published_at <= cutoff GROUP BY ALL),
quoted AS (
    SELECT ticker, minutes_before, yes_bid, yes_ask, open_interest
    FROM moments JOIN updates USING (ticker)
    WHERE event_time <= cutoff AND received_at <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY ticker, minutes_before ORDER BY event_time DESC, frame_id DESC) = 1),
booked AS (
    SELECT ticker, minutes_before, yes_depth, no_depth
    FROM moments JOIN books USING (ticker)
    WHERE captured_at <= cutoff
    QUALIFY row_number() OVER (
        PARTITION BY ticker, minutes_before ORDER BY captured_at DESC, snapshot_id DESC) = 1)
SELECT ticker, minutes_before, outcome, last_price, coalesce(traded_volume, 0) AS traded_volume,
       yes_bid, yes_ask, open_interest, yes_depth, no_depth
FROM moments
LEFT JOIN traded USING (ticker, minutes_before)
LEFT JOIN quoted USING (ticker, minutes_before)
LEFT JOIN booked USING (ticker, minutes_before)
"""
