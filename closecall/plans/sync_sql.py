"""DuckDB SQL queries for the expected results of the ingestion and backfill plans."""

from closecall.plans.accuracy_sql import BRIER_BY_HORIZON
from closecall.plans.prices_sql import BUILD_CANDLES
from closecall.plans.shared_sql import (
    BAR_COLUMNS,
    CATEGORIES,
    IS_LATEST_LISTING,
    IS_PENDING,
    LANDED_BARS,
    LISTINGS,
    RUN_TIMESTAMP,
    SYNC_LOWER_BOUND,
    UPSERTED_MARKETS,
)

_READY_MARKETS = f"""{LANDED_BARS},
ready AS (SELECT ticker FROM markets WHERE {IS_PENDING} AND ticker IN (FROM answered))"""

_BATCHES = f"""
batched AS (
    SELECT ticker, close_time,
           row_number() OVER (ORDER BY close_time DESC, ticker) AS work_rank,
           (work_rank + 25) // 26 AS batch_no
    FROM markets WHERE {IS_PENDING})"""

_LOOKBACKS = """
lookbacks(period_interval, lookback_seconds) AS (VALUES (1, 9000), (60, 432000), (1440, 2592000))"""

_REQUEST_COLUMNS = """
    period_interval, count(*)::INT AS n_markets,
    string_agg(ticker, ',' ORDER BY work_rank) AS market_tickers,
    epoch_us(min(close_time)) // 1000000 - lookback_seconds AS start_ts,
    epoch_us(max(close_time)) // 1000000 AS end_ts"""

_MAX_BARS = """
    (n_markets * (floor(end_ts / (60 * period_interval))
                  - ceil(start_ts / (60 * period_interval)) + 1))::BIGINT AS max_bars"""

MARKET_SYNC = f"""
WITH {LISTINGS},
winners AS (SELECT * FROM offered WHERE settlement_ts >= {SYNC_LOWER_BOUND} QUALIFY {IS_LATEST_LISTING}),
{UPSERTED_MARKETS}
SELECT * FROM upserted
"""

MARKET_SYNC_FIRST_RUN = f"""
WITH {LISTINGS}
SELECT * EXCLUDE (page_id, element_no, fetched_at, is_mve, problem),
       NULL::VARCHAR AS series_ticker, NULL::VARCHAR AS category,
       NULL::TIMESTAMPTZ AS candles_synced_at
FROM offered WHERE settlement_ts >= {RUN_TIMESTAMP} - to_hours(48)
QUALIFY {IS_LATEST_LISTING}
"""

MARKET_SYNC_RESTART = f"""
WITH {LISTINGS},
first_take AS (SELECT ticker FROM offered WHERE settlement_ts >= {SYNC_LOWER_BOUND}),
before AS (
    SELECT max(sync_value) AS sync_value, max(updated) AS updated
    FROM sync_metadata WHERE sync_key = 'markets_last_sync'),
stopped AS (
    SELECT 1 AS attempt, {SYNC_LOWER_BOUND} AS lower_bound,
           (SELECT count(*) FROM first_take) AS n_offered,
           (SELECT count(*) FROM (FROM first_take EXCEPT SELECT ticker FROM markets)) AS n_inserted,
           (SELECT count(*) FROM (FROM first_take UNION SELECT ticker FROM markets)) AS n_markets,
           sync_value AS checkpoint_value, updated AS checkpoint_updated
    FROM before),
restarted AS (
    SELECT * REPLACE (
        2 AS attempt, 0 AS n_inserted,
        if(n_offered > 0, n_offered::VARCHAR, checkpoint_value) AS checkpoint_value,
        if(n_offered > 0, {RUN_TIMESTAMP}, checkpoint_updated) AS checkpoint_updated)
    FROM stopped),
next_bound AS (SELECT if(n_offered > 0, {RUN_TIMESTAMP} - to_hours(6), lower_bound) FROM restarted),
next_take AS (
    SELECT count(*) AS n,
           count(DISTINCT ticker) FILTER (
               ticker NOT IN (FROM first_take UNION SELECT ticker FROM markets)) AS n_new
    FROM offered WHERE settlement_ts >= (FROM next_bound))
FROM stopped
UNION ALL FROM restarted
UNION ALL
SELECT 3, (FROM next_bound), n, n_new, n_markets + n_new,
       if(n > 0, n::VARCHAR, checkpoint_value), if(n > 0, {RUN_TIMESTAMP}, checkpoint_updated)
FROM restarted POSITIONAL JOIN next_take
"""

CANDLE_BACKFILL = f"""
WITH {_READY_MARKETS}
SELECT * FROM candlesticks
UNION ALL
SELECT {BAR_COLUMNS}
FROM landed_bars ANTI JOIN candlesticks USING (ticker, period_interval, end_period_ts)
WHERE ticker IN (FROM ready)
QUALIFY row_number() OVER (
    PARTITION BY ticker, period_interval, end_period_ts
    ORDER BY fetched_at, page_id, entry_no, bar_no) = 1
"""

CANDLE_BACKFILL_RESUME = f"""
WITH {_READY_MARKETS}, backfilled AS ({CANDLE_BACKFILL})
SELECT ticker,
       if(ticker IN (FROM ready), {RUN_TIMESTAMP} + to_hours(1), candles_synced_at) AS candles_synced_at,
       (SELECT count(*) FROM candlesticks c WHERE c.ticker = m.ticker) AS n_bars_before,
       (SELECT count(*) FROM backfilled c WHERE c.ticker = m.ticker) AS n_bars_after
FROM markets m
"""

# Each step reuses the query of its standalone plan, with CTEs that shadow the stored tables with
# the output of the previous step.
SYNC_AND_SCORE = f"""
WITH synced AS MATERIALIZED ({MARKET_SYNC}),
backfilled AS (WITH markets AS (FROM synced) FROM ({CANDLE_BACKFILL})),
marked AS (
    WITH markets AS (FROM synced), {_READY_MARKETS}
    SELECT * REPLACE (if(ticker IN (FROM ready), {RUN_TIMESTAMP}, candles_synced_at)
                      AS candles_synced_at)
    FROM markets)
FROM (WITH markets AS (FROM marked), candlesticks AS (FROM backfilled) FROM ({BRIER_BY_HORIZON}))
"""

MARKET_PAGE_SCAN = f"WITH {LISTINGS} SELECT * FROM listings"

CANDLE_PAGE_SCAN = f"WITH {LANDED_BARS} SELECT page_id, {BAR_COLUMNS} FROM landed_bars"

TRADE_INGEST = """
WITH classed AS (
    SELECT *,
           CASE WHEN row_number() OVER (PARTITION BY trade_id) > 1 THEN 'repeat'
                WHEN price BETWEEN 1 AND 99 AND qty > 0 THEN 'valid'
                ELSE 'rejected' END AS class
    FROM trades)
SELECT timezone('UTC', ts)::DATE AS trade_date,
       count(*) AS n_rows,
       count(*) FILTER (class = 'repeat') AS n_repeats,
       count(*) FILTER (class = 'rejected') AS n_rejected,
       count(*) FILTER (class = 'valid') AS n_written,
       count(*) FILTER (class = 'valid' AND published_at > ts + to_minutes(10)) AS n_late,
       coalesce(sum(qty) FILTER (class = 'valid'), 0)::BIGINT AS contracts
FROM classed GROUP BY trade_date
"""

CATEGORISE_MARKETS = f"WITH {CATEGORIES} SELECT * FROM categories"

CANDLE_STORE_COMPACTION = """
SELECT period_interval, timezone('UTC', end_period_ts)::DATE AS bar_date,
       count(*) AS n_bars, count(price_close) AS n_priced, count(DISTINCT ticker) AS n_markets,
       sum(volume)::BIGINT AS volume,
       min(end_period_ts) AS first_end, max(end_period_ts) AS last_end
FROM candlesticks GROUP BY period_interval, bar_date
"""

BACKFILL_WORK_LIST = """
SELECT ticker, close_time,
       row_number() OVER (ORDER BY close_time DESC NULLS LAST, ticker) AS work_rank,
       CASE WHEN close_time IS NOT NULL THEN (work_rank + 25) // 26 END AS batch_no
FROM markets WHERE status = 'finalized' AND candles_synced_at IS NULL
"""

BACKFILL_REQUEST_PLAN = f"""
WITH {_BATCHES}, {_LOOKBACKS},
requests AS (
    SELECT batch_no, {_REQUEST_COLUMNS}
    FROM batched, lookbacks GROUP BY batch_no, period_interval, lookback_seconds)
SELECT *, {_MAX_BARS}, max_bars > 10000 AS over_limit FROM requests
"""

BACKFILL_BOUNDED_REQUESTS = f"""
WITH {_BATCHES}, {_LOOKBACKS},
requests AS (
    SELECT {_REQUEST_COLUMNS}
    FROM batched, lookbacks
    GROUP BY period_interval, lookback_seconds, floor(epoch(close_time) / lookback_seconds),
             (work_rank - 1) // CASE period_interval WHEN 1 THEN 33 WHEN 60 THEN 41 ELSE 100 END)
SELECT *, {_MAX_BARS} FROM requests
"""

BACKFILL_REQUESTED_BARS = f"""
WITH {LANDED_BARS}
SELECT batch_no, {BAR_COLUMNS}
FROM landed_bars
JOIN (SELECT *, unnest(string_split(market_tickers, ',')) AS ticker FROM ({BACKFILL_REQUEST_PLAN}))
     USING (ticker, period_interval)
WHERE epoch(end_period_ts) BETWEEN start_ts AND end_ts
"""

BACKFILL_RETRY_LIST = f"""
WITH {LANDED_BARS},
attempts AS (
    SELECT DISTINCT page_id, fetched_at, period_interval,
           unnest(string_split(market_tickers, ',')) AS ticker,
           CASE WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN doc IS NULL THEN 'malformed_body'
                WHEN page_id NOT IN (SELECT page_id FROM good_pages) THEN 'incomplete_entry'
           END AS problem
    FROM candle_documents)
SELECT ticker, period_interval, count(page_id) AS n_attempts, max(fetched_at) AS last_attempt_at,
       last(problem ORDER BY fetched_at, page_id) AS last_problem
FROM (SELECT ticker, unnest([1, 60, 1440]) AS period_interval FROM markets WHERE {IS_PENDING})
LEFT JOIN attempts USING (ticker, period_interval)
GROUP BY ticker, period_interval HAVING count(problem) = n_attempts
"""

BACKFILL_PROGRESS = f"""
WITH {_READY_MARKETS}, {_BATCHES},
offers AS (
    SELECT r.ticker, count(b.ticker) AS n_bars
    FROM ready r LEFT JOIN landed_bars b ON b.ticker = r.ticker GROUP BY r.ticker),
batches AS (
    SELECT batch_no, count(*) AS n_markets, count(n_bars) AS n_synced,
           coalesce(sum(n_bars), 0)::BIGINT AS n_candles
    FROM batched LEFT JOIN offers USING (ticker) GROUP BY batch_no)
SELECT *,
       (sum(n_synced) OVER (ORDER BY batch_no))::BIGINT AS total_synced,
       (sum(n_candles) OVER (ORDER BY batch_no))::BIGINT AS total_candles,
       (sum(n_markets) OVER ())::BIGINT - total_synced AS n_remaining
FROM batches
"""

LOOKBACK_CANDLES = f"""
WITH {_LOOKBACKS}
SELECT c.*, m.close_time
FROM candlesticks c JOIN markets m USING (ticker) JOIN lookbacks USING (period_interval)
WHERE end_period_ts BETWEEN close_time - to_seconds(lookback_seconds) AND close_time
"""

LOOKBACK_COVERAGE = f"""
WITH {_LOOKBACKS},
spans AS (
    SELECT ticker, period_interval, close_time - to_seconds(lookback_seconds) AS opens, close_time
    FROM markets, lookbacks WHERE candles_synced_at IS NOT NULL AND close_time IS NOT NULL),
bars AS (
    SELECT *, end_period_ts BETWEEN opens AND close_time AS inside
    FROM spans LEFT JOIN candlesticks USING (ticker, period_interval)),
points AS (
    SELECT ticker, period_interval, unnest([opens, close_time]) AS moment FROM spans
    UNION ALL
    SELECT ticker, period_interval, end_period_ts FROM bars
    WHERE inside AND price_close IS NOT NULL),
gaps AS (
    SELECT ticker, period_interval, max(gap) // 1000000 AS longest_gap_seconds
    FROM (SELECT *, epoch_us(moment) - lag(epoch_us(moment))
                    OVER (PARTITION BY ticker, period_interval ORDER BY moment) AS gap
          FROM points)
    GROUP BY ticker, period_interval)
SELECT ticker, period_interval,
       count(*) FILTER (inside) AS n_bars,
       count(price_close) FILTER (inside) AS n_priced,
       count(*) FILTER (NOT inside) AS n_outside,
       longest_gap_seconds
FROM bars JOIN gaps USING (ticker, period_interval) GROUP BY ALL
"""

CANDLE_GAP_REPAIR = f"""
SELECT {BAR_COLUMNS}, 'stored' AS source FROM candlesticks
UNION ALL
SELECT b.* EXCLUDE (n_trades), NULL, 'tape'
FROM ({BUILD_CANDLES}) b
JOIN markets m ON m.ticker = b.ticker
ANTI JOIN candlesticks c
  ON (c.ticker, c.period_interval, c.end_period_ts) = (b.ticker, b.period_interval, b.end_period_ts)
WHERE m.candles_synced_at IS NOT NULL
  AND b.end_period_ts <= m.close_time
  AND b.end_period_ts >= m.close_time - CASE b.period_interval
          WHEN 1 THEN to_minutes(150) WHEN 60 THEN to_hours(120) ELSE to_hours(720) END
"""
