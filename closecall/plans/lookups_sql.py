"""DuckDB reference queries for the lookup plans with their default arguments."""

from closecall.plans.shared_sql import IS_LATEST_LISTING, LISTINGS

LIST_MARKETS = """
SELECT * FROM (
    SELECT unnest([
        CASE WHEN event_ticker = 'COUNCIL-25JUN14' THEN 'event' END,
        CASE WHEN ticker IN ('COUNCIL-25JUN14-CHAIR', 'ZELDRU-25MAR1700DW-W1', 'UNLISTED')
             THEN 'tickers' END,
        CASE WHEN status IN ('settled', 'finalized') AND event_ticker IN (
                      SELECT event_ticker FROM market_events WHERE series_ticker = 'ZELDRU')
             THEN 'series' END,
        CASE WHEN created_time BETWEEN '2025-03-01 00:00:00+00' AND '2025-05-01 00:00:00+00'
              AND updated_time >= '2025-04-15 00:00:00+00'
             THEN 'changed' END,
        CASE WHEN close_time BETWEEN '2025-05-01 00:00:00+00' AND '2025-06-15 00:00:00+00'
              AND settlement_ts BETWEEN '2025-05-01 00:00:00+00' AND '2025-06-15 00:00:00+00'
             THEN 'closed' END]) AS search_name,
        ticker, event_ticker, status, close_time, result, volume
    FROM markets)
WHERE search_name IS NOT NULL
"""

LIST_TRADES = """
SELECT DISTINCT trade_id, ticker, ts, price, qty, taker_side
FROM trades
WHERE ticker = 'COUNCIL-25JUN14-CHAIR'
  AND ts BETWEEN '2025-05-01 00:00:00+00' AND '2025-06-14 12:00:00+00'
"""

TRADE_KEYSET_PAGES = """
WITH paged AS (
    SELECT *, (row_number() OVER (ORDER BY ts, trade_id) + 999) // 1000 AS page_no,
           page_no * 1000 < count(*) OVER () AS has_next
    FROM (SELECT DISTINCT * FROM trades))
SELECT page_no, count(*)::INT AS n_trades,
       min(ts) AS first_ts,
       first(trade_id ORDER BY ts, trade_id) AS first_trade_id,
       max(ts) FILTER (has_next) AS cursor_ts,
       last(trade_id ORDER BY ts, trade_id) FILTER (has_next) AS cursor_trade_id
FROM paged GROUP BY page_no
"""

CANDLE_RANGE_WITH_CARRY_IN = """
SELECT *, end_period_ts < '2025-05-12 00:00:00+00' AS is_carry_in
FROM candlesticks
WHERE period_interval = 60 AND end_period_ts <= '2025-05-28 00:00:00+00'
  AND ticker IN (
      SELECT ticker FROM markets
      WHERE open_time <= '2025-05-28 00:00:00+00' AND close_time >= '2025-05-12 00:00:00+00')
QUALIFY NOT is_carry_in
     OR end_period_ts = max(end_period_ts) OVER (PARTITION BY ticker, is_carry_in)
"""

LIST_EVENTS_NESTED = """
SELECT event_ticker, e.series_ticker, title, milestones, count(*)::INT AS n_markets,
       list({'ticker': ticker, 'status': status, 'result': result, 'volume': volume}
            ORDER BY ticker) AS nested_markets
FROM (SELECT DISTINCT * FROM market_events) e JOIN markets USING (event_ticker)
GROUP BY ALL
HAVING bool_or(status IN ('settled', 'finalized') AND close_time >= '2025-03-01 00:00:00+00')
"""

LIST_SERIES_VOLUME = """
SELECT s.series_ticker, s.title, s.tags, s.product_metadata,
       count(DISTINCT e.event_ticker) AS n_events, count(m.ticker) AS n_markets,
       coalesce(sum(m.volume), 0)::BIGINT AS volume
FROM market_series s
LEFT JOIN (SELECT DISTINCT * FROM market_events) e ON e.series_ticker = s.series_ticker
LEFT JOIN markets m ON m.event_ticker = e.event_ticker
WHERE s.category = 'Sports' AND ('league' IN s.tags OR 'playoffs' IN s.tags)
GROUP BY ALL
"""

TICKER_LOOKUP = """
SELECT t.ticker, m.status, m.event_ticker, e.title AS event_title, e.series_ticker,
       s.title AS series_title,
       CASE WHEN m.ticker IS NULL THEN 'market'
            WHEN e.event_ticker IS NULL THEN 'event'
            WHEN s.series_ticker IS NULL THEN 'series' END AS first_missing
FROM (SELECT DISTINCT ticker FROM trades) t
LEFT JOIN markets m ON m.ticker = t.ticker
LEFT JOIN (SELECT DISTINCT * FROM market_events) e ON e.event_ticker = m.event_ticker
LEFT JOIN market_series s ON s.series_ticker = e.series_ticker
"""

LANDED_MARKET_SEARCH = f"""
WITH {LISTINGS},
winners AS (SELECT * FROM listings WHERE ticker IS NOT NULL QUALIFY {IS_LATEST_LISTING}),
matches AS (
    SELECT 'only' AS search_name, 100 AS size, * FROM winners WHERE is_mve
    UNION ALL
    SELECT 'exclude', 1000, * FROM winners WHERE NOT is_mve AND status IN ('settled', 'finalized')
    UNION ALL
    SELECT 'resumed', 100, * FROM winners WHERE ticker > 'COUNCIL-25JUN14-CHAIR'),
paged AS (
    SELECT *, (row_number() OVER search - 1) // size + 1 AS page_no
    FROM matches WINDOW search AS (PARTITION BY search_name ORDER BY ticker))
SELECT search_name, page_no, ticker, event_ticker, status, result, volume, is_mve,
       CASE WHEN page_no < max(page_no) OVER (PARTITION BY search_name)
            THEN max(ticker) OVER (PARTITION BY search_name, page_no) END AS next_cursor
FROM paged
"""

CATALOGUE_RECORD_LOOKUP = """
SELECT m.event_ticker, e.event_ticker IS NOT NULL AS event_found, e.series_ticker,
       e.title AS event_title, e.mutually_exclusive, e.created_time, e.milestones,
       s.series_ticker IS NOT NULL AS series_found, s.title AS series_title, s.category,
       s.frequency, s.tags, s.product_metadata
FROM (SELECT DISTINCT event_ticker FROM markets) m
LEFT JOIN (SELECT DISTINCT * FROM market_events) e ON e.event_ticker = m.event_ticker
LEFT JOIN market_series s ON s.series_ticker = e.series_ticker
"""
