"""DuckDB reference queries for the audit plans."""

from closecall.plans.shared_sql import (
    BAR_COLUMNS,
    IS_LATEST_LISTING,
    LANDED_BARS,
    LISTINGS,
    PAGE_DOCUMENT,
    SYNC_LOWER_BOUND,
)

INTEGRITY_VIOLATIONS = f"""
WITH {LISTINGS}, {LANDED_BARS},
market_nulls AS (
    SELECT count(*) - count(COLUMNS([
        'ticker', 'event_ticker', 'market_type', 'created_time', 'open_time', 'status', 'volume',
        'volume_fp', 'open_interest', 'open_interest_fp']))
    FROM listings),
bar_nulls AS (
    SELECT count(*) - count(COLUMNS([
        'ticker', 'period_interval', 'end_period_ts', 'volume', 'open_interest']))
    FROM staged_bars)
SELECT 'markets' AS table_name, 'not_null:' || name AS check_name, value AS n_violations
FROM (UNPIVOT market_nulls ON COLUMNS(*))
UNION ALL
SELECT 'candlesticks', 'not_null:' || name, value FROM (UNPIVOT bar_nulls ON COLUMNS(*))
UNION ALL
SELECT 'markets', 'primary_key', count(ticker) - count(DISTINCT ticker) FROM listings
UNION ALL
SELECT 'candlesticks', 'primary_key',
       count(*) - count(DISTINCT (ticker, period_interval, end_period_ts))
FROM staged_bars WHERE ticker IS NOT NULL AND end_period_ts IS NOT NULL
UNION ALL
SELECT 'candlesticks', 'foreign_key', count(ticker)
FROM staged_bars ANTI JOIN markets USING (ticker) ANTI JOIN listings USING (ticker)
"""

MARKET_STATUS_COUNTS = """
SELECT status, count(*) AS cnt, (row_number() OVER (ORDER BY cnt DESC, status))::INT AS sort_order
FROM markets GROUP BY status
"""

MARKET_REVISION_HISTORY = f"""
WITH {LISTINGS},
compared AS (
    SELECT *, row_number() OVER history AS place,
           place = 1
           OR status IS DISTINCT FROM lag(status) OVER history
           OR result IS DISTINCT FROM lag(result) OVER history
           OR volume IS DISTINCT FROM lag(volume) OVER history AS starts_version
    FROM listings WHERE ticker IS NOT NULL
    WINDOW history AS (
        PARTITION BY ticker ORDER BY fetched_at, updated_time NULLS FIRST, page_id, element_no)),
versions AS (
    SELECT ticker, version_no, status, result, volume,
           count(*) AS n_seen, min(fetched_at) AS valid_from
    FROM (SELECT *, (sum(starts_version::INT) OVER (PARTITION BY ticker ORDER BY place))::INT
                    AS version_no
          FROM compared)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY ticker ORDER BY version_no) AS valid_to FROM versions
"""

MISSED_SETTLEMENTS = f"""
WITH {LISTINGS}, winners AS (SELECT * FROM offered QUALIFY {IS_LATEST_LISTING})
SELECT w.ticker, if(m.ticker IS NULL, 'missing', 'outdated') AS finding, w.settlement_ts,
       w.result AS landed_result, m.result AS stored_result
FROM winners w LEFT JOIN markets m ON m.ticker = w.ticker
WHERE (w.settlement_ts IS NULL OR w.settlement_ts < {SYNC_LOWER_BOUND})
  AND (m.ticker IS NULL OR m.status <> w.status OR m.volume <> w.volume
       OR m.result IS DISTINCT FROM w.result)
"""

SYNC_OVERLAP_COVERAGE = f"""
WITH {LISTINGS}
SELECT overlap_hours, count(DISTINCT ticker) AS n_markets,
       count(DISTINCT ticker) FILTER (settlement_ts >= fetched_at - to_hours(overlap_hours))
           AS n_caught,
       n_caught / n_markets AS caught_share
FROM (SELECT *, unnest([1, 6, 12, 24, 48, 168]) AS overlap_hours FROM offered)
GROUP BY overlap_hours
"""

CANDLE_CONFLICTS = f"""
WITH {LANDED_BARS}
SELECT ticker, period_interval, end_period_ts, count(*) AS n_copies,
       count(DISTINCT [price_open, price_high, price_low, price_close, volume, open_interest])
           AS n_versions,
       bool_or(from_store) AS is_stored,
       min(price_close) AS min_close, max(price_close) AS max_close
FROM (SELECT *, true AS from_store FROM candlesticks
      UNION ALL SELECT {BAR_COLUMNS}, false FROM landed_bars)
GROUP BY ticker, period_interval, end_period_ts HAVING n_versions >= 2
"""

CANDLE_QUALITY_AUDIT = """
WITH bars AS (
    SELECT *, [price_open, price_high, price_low, price_close] AS prices FROM candlesticks)
SELECT * FROM (
    SELECT ticker, period_interval, end_period_ts, unnest([
        CASE WHEN period_interval NOT IN (1, 60, 1440) THEN 'unknown_period'
             WHEN epoch_us(end_period_ts) % (period_interval::BIGINT * 60000000) <> 0
             THEN 'off_grid' END,
        CASE WHEN list_count(prices) BETWEEN 1 AND 3 THEN 'partial_prices' END,
        CASE WHEN list_bool_or([p < 0 OR p > 100 FOR p IN prices]) THEN 'price_range' END,
        CASE WHEN list_bool_or([price_high < p OR price_low > p FOR p IN prices])
             THEN 'price_order' END,
        CASE WHEN volume < 0 OR open_interest < 0 THEN 'negative_count' END]) AS problem
    FROM bars)
WHERE problem IS NOT NULL
"""

MARKET_QUALITY_AUDIT = r"""
WITH checked AS (
    SELECT *, status IN ('finalized', 'settled') AS is_over,
           ticker IN (SELECT ticker FROM candlesticks) AS has_bars,
           [regexp_full_match(pair[1], '[0-9]+(\.[0-9]+)?')
            AND try_cast(split_part(pair[1], '.', 1) AS BIGINT) IS NOT DISTINCT FROM pair[2]
            FOR pair IN [(volume_fp, volume), (open_interest_fp, open_interest)]] AS texts_agree
    FROM markets)
SELECT * FROM (
    SELECT ticker, unnest([
        CASE WHEN result NOT IN ('yes', 'no') THEN 'odd_result' END,
        CASE WHEN is_over AND result IS NULL THEN 'no_result' END,
        CASE WHEN is_over AND close_time IS NULL THEN 'no_close_time' END,
        CASE WHEN created_time > open_time OR open_time > close_time OR close_time > settlement_ts
             THEN 'time_order' END,
        CASE WHEN NOT list_bool_and(texts_agree) THEN 'count_text' END,
        CASE WHEN candles_synced_at IS NOT NULL AND NOT has_bars THEN 'synced_without_bars' END,
        CASE WHEN candles_synced_at IS NULL AND has_bars THEN 'bars_without_mark' END]) AS problem
    FROM checked)
WHERE problem IS NOT NULL
"""

LANDING_HEALTH = f"""
WITH landed AS (
    SELECT 'markets' AS endpoint, fetched_at, http_status, body FROM market_pages
    UNION ALL SELECT 'candles', fetched_at, http_status, body FROM candle_pages),
classed AS (
    SELECT *, coalesce(json_array_length(doc, '$.markets'), 0) AS n,
           CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'failed'
                WHEN doc IS NULL THEN 'malformed'
                WHEN n = 0 THEN 'empty'
                ELSE 'filled' END AS class
    FROM (SELECT *, {PAGE_DOCUMENT} AS doc FROM landed))
SELECT endpoint, timezone('UTC', fetched_at)::DATE AS fetch_date, count(*) AS n_pages,
       count(*) FILTER (class = 'failed') AS n_failed,
       count(*) FILTER (class = 'malformed') AS n_malformed,
       count(*) FILTER (class = 'empty') AS n_empty,
       count(*) FILTER (class = 'filled') AS n_filled,
       sum(n)::BIGINT AS n_entries
FROM classed GROUP BY endpoint, fetch_date
"""

CURSOR_CHAIN_AUDIT = f"""
WITH RECURSIVE
readable AS (
    SELECT page_id, fetched_at, coalesce(request_cursor, '') AS asked,
           coalesce(doc ->> 'cursor', '') AS offers,
           coalesce(json_array_length(doc, '$.markets'), 0) AS n,
           offers = '' OR n = 0 AS is_terminal
    FROM (SELECT *, {PAGE_DOCUMENT} AS doc FROM market_pages) WHERE doc IS NOT NULL),
sweeps(first_page_id, page_id) AS (
    SELECT page_id, page_id FROM readable WHERE asked = ''
    UNION
    SELECT s.first_page_id, b.page_id
    FROM sweeps s
    JOIN readable a ON a.page_id = s.page_id AND NOT a.is_terminal
    JOIN readable b ON b.asked = a.offers)
SELECT first_page_id, count(*) AS n_pages, sum(n)::BIGINT AS n_elements,
       max(fetched_at) AS last_fetched_at, bool_or(is_terminal) AS is_complete
FROM sweeps JOIN readable USING (page_id) GROUP BY first_page_id
"""
