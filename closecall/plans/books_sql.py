"""DuckDB reference queries for the order-book and quote plans."""

from closecall.plans.shared_sql import BOOKS, FRAMES

ORDERBOOK_FEATURES = f"""
WITH {BOOKS}
SELECT snapshot_id, ticker, captured_at, best_bid, best_ask, best_ask - best_bid AS spread,
       (best_bid + best_ask) / 2 AS mid, yes_depth, no_depth,
       (yes_depth - no_depth) / nullif(yes_depth + no_depth, 0) AS imbalance
FROM books
"""

ORDERBOOK_IMBALANCE_SIGNAL = f"""
WITH {BOOKS},
latest AS (
    SELECT *
    FROM (SELECT *, unnest([60, 1440]) AS minutes_before FROM markets) JOIN books USING (ticker)
    WHERE result IN ('yes', 'no') AND yes_depth > 0 AND no_depth > 0
      AND captured_at <= close_time - to_minutes(minutes_before)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, minutes_before ORDER BY captured_at DESC, snapshot_id DESC) = 1)
SELECT minutes_before, (5 * yes_depth // (yes_depth + no_depth))::INT AS depth_band,
       count(*) AS n_markets, avg((best_bid + best_ask) / 200) AS mean_forecast,
       avg((result = 'yes')::INT) AS yes_rate
FROM latest GROUP BY ALL
"""

ORDERBOOK_FILL_COST = f"""
WITH {BOOKS},
offers AS (
    SELECT snapshot_id, 100 - price AS ask, sum(qty) AS size,
           sum(sum(qty)) OVER (PARTITION BY snapshot_id ORDER BY price DESC) - size AS cheaper
    FROM levels WHERE side = 'no' GROUP BY snapshot_id, price),
wanted AS (SELECT snapshot_id, ticker, unnest([100, 1000]) AS order_qty FROM orderbook_snapshots),
fills AS (
    SELECT w.*, ask, if(ask IS NULL, 0, least(size, order_qty - cheaper)) AS taken
    FROM wanted w LEFT JOIN offers o ON o.snapshot_id = w.snapshot_id AND cheaper < order_qty)
SELECT snapshot_id, order_qty, ticker, sum(taken)::BIGINT AS filled_qty,
       coalesce(sum(taken * ask), 0)::BIGINT AS cost_cents, max(ask) AS worst_price
FROM fills GROUP BY ALL
"""

TIME_WEIGHTED_SPREAD = f"""
WITH {FRAMES},
quotes AS (
    SELECT ticker, yes_ask - yes_bid AS spread,
           least(3600, coalesce(
               epoch(lead(event_time) OVER (PARTITION BY ticker ORDER BY event_time, frame_id))
               - epoch(event_time), 0))::BIGINT AS duration
    FROM updates WHERE yes_bid < yes_ask)
SELECT ticker, count(*) AS n_quotes, sum(duration)::BIGINT AS quoted_seconds,
       sum(spread * duration) / nullif(quoted_seconds, 0) AS mean_spread
FROM quotes GROUP BY ticker
"""
