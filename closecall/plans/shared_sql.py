"""Common table expressions (CTEs) and SQL fragments shared by the DuckDB reference queries."""

RUN_TIMESTAMP = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

HORIZONS = """
horizons(interval_name, minutes_before, period) AS (VALUES
    ('15m', 15, 1), ('30m', 30, 1), ('1h', 60, 1), ('2h', 120, 1),
    ('4h', 240, 60), ('12h', 720, 60), ('24h', 1440, 60), ('2d', 2880, 60), ('4d', 5760, 60),
    ('1w', 10080, 1440), ('2w', 20160, 1440))"""

MATCHED_BARS = f"""{HORIZONS},
matched AS (
    SELECT m.*, h.*, c.period_interval, c.end_period_ts, c.price_close
    FROM markets m
    JOIN candlesticks c USING (ticker)
    JOIN horizons h ON c.end_period_ts <= m.close_time - to_minutes(h.minutes_before)
    QUALIFY row_number() OVER (
        PARTITION BY m.ticker, h.minutes_before
        ORDER BY c.end_period_ts DESC, c.period_interval = h.period DESC) = 1)"""

FORECASTS = f"""{MATCHED_BARS},
forecasts AS (
    SELECT * EXCLUDE (series_ticker, category),
           price_close::DOUBLE / 100 AS forecast,
           (result = 'yes')::INT AS outcome,
           pow(forecast - outcome, 2) AS error
    FROM matched
    WHERE result IS NOT NULL AND candles_synced_at IS NOT NULL
      AND period_interval = period AND price_close IS NOT NULL)"""

PRICED_HOURS = """
priced_hours AS (
    SELECT ticker, end_period_ts, price_close FROM candlesticks
    WHERE period_interval = 60 AND price_close IS NOT NULL)"""

EXCLUSIVE_PRICES = f"""{PRICED_HOURS},
exclusive_prices AS (
    SELECT m.ticker, m.event_ticker, coalesce(m.result = 'yes', false)::INT AS outcome,
           least(greatest(b.price_close, 1), 99) AS price
    FROM markets m
    ASOF LEFT JOIN priced_hours b
      ON m.ticker = b.ticker AND m.close_time - to_hours(24) >= b.end_period_ts
    WHERE m.event_ticker IN (SELECT event_ticker FROM market_events WHERE mutually_exclusive)
    WINDOW event AS (PARTITION BY m.event_ticker)
    QUALIFY count(*) OVER event >= 2 AND count(b.price_close) OVER event = count(*) OVER event)"""

CATEGORIES = """
categories AS (
    SELECT m.ticker, m.event_ticker, e.series_ticker, s.category
    FROM markets m
    LEFT JOIN (SELECT DISTINCT * FROM market_events) e USING (event_ticker)
    LEFT JOIN market_series s ON s.series_ticker = e.series_ticker)"""

CLEAN_TRADES = """
tape AS (SELECT DISTINCT * FROM trades WHERE price BETWEEN 1 AND 99 AND qty > 0)"""

PAGE_DOCUMENT = """
    CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(body)
         THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"""

LISTINGS = f"""
market_documents AS (SELECT *, {PAGE_DOCUMENT} AS doc FROM market_pages),
elements AS (
    SELECT page_id, fetched_at, unnest(items) AS e, generate_subscripts(items, 1)::INT AS element_no
    FROM (SELECT *, json_extract(doc, '$.markets[*]') AS items FROM market_documents)),
listings AS (
    SELECT page_id, element_no, fetched_at,
           e ->> 'ticker' AS ticker,
           e ->> 'event_ticker' AS event_ticker,
           e ->> 'market_type' AS market_type,
           try_cast(e ->> 'created_time' AS TIMESTAMPTZ) AS created_time,
           try_cast(e ->> 'updated_time' AS TIMESTAMPTZ) AS updated_time,
           try_cast(e ->> 'open_time' AS TIMESTAMPTZ) AS open_time,
           try_cast(e ->> 'close_time' AS TIMESTAMPTZ) AS close_time,
           try_cast(e ->> 'latest_expiration_time' AS TIMESTAMPTZ) AS latest_expiration_time,
           e ->> 'status' AS status,
           (e ->> 'volume')::BIGINT AS volume,
           e ->> 'volume_fp' AS volume_fp,
           e ->> 'result' AS result,
           (e ->> 'open_interest')::BIGINT AS open_interest,
           e ->> 'open_interest_fp' AS open_interest_fp,
           try_cast(e ->> 'settlement_ts' AS TIMESTAMPTZ) AS settlement_ts,
           coalesce((e ->> 'is_mve')::BOOLEAN, false) AS is_mve,
           CASE WHEN list_count(e ->> [
                         'ticker', 'event_ticker', 'market_type', 'created_time', 'open_time',
                         'status', 'volume', 'volume_fp', 'open_interest', 'open_interest_fp']) < 10
                THEN 'missing_required'
                WHEN list_count(e ->> [
                         'created_time', 'updated_time', 'open_time', 'close_time',
                         'latest_expiration_time', 'settlement_ts'])
                   > list_count([created_time, updated_time, open_time, close_time,
                                 latest_expiration_time, settlement_ts])
                THEN 'bad_time' END AS problem
    FROM elements),
offered AS (
    SELECT * FROM listings
    WHERE problem IS NULL AND status IN ('settled', 'finalized') AND NOT is_mve AND volume <> 0)"""

IS_LATEST_LISTING = """row_number() OVER (
    PARTITION BY ticker
    ORDER BY fetched_at DESC, updated_time DESC NULLS LAST, page_id DESC, element_no DESC) = 1"""

SYNC_LOWER_BOUND = f"""coalesce(
    (SELECT updated - to_hours(6) FROM sync_metadata WHERE sync_key = 'markets_last_sync'),
    {RUN_TIMESTAMP} - to_hours(48))"""

# Requires a preceding `winners` CTE with one listing per ticker.
UPSERTED_MARKETS = """
upserted AS (
    SELECT w.* EXCLUDE (page_id, element_no, fetched_at, is_mve, problem),
           m.series_ticker, m.category, m.candles_synced_at
    FROM winners w LEFT JOIN markets m ON m.ticker = w.ticker
    UNION ALL
    SELECT * FROM markets WHERE ticker NOT IN (SELECT ticker FROM winners))"""

BAR_COLUMNS = """ticker, period_interval, end_period_ts,
    price_open, price_high, price_low, price_close, volume, open_interest"""

LANDED_BARS = f"""
candle_documents AS (SELECT *, {PAGE_DOCUMENT} AS doc FROM candle_pages),
entries AS (
    SELECT page_id, fetched_at, period_interval,
           unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
    FROM (SELECT *, json_extract(doc, '$.markets[*]') AS items FROM candle_documents)),
raw_bars AS (
    SELECT page_id, fetched_at, period_interval, entry_no, ticker,
           unnest(items) AS bar, generate_subscripts(items, 1) AS bar_no
    FROM (SELECT *, entry ->> 'market_ticker' AS ticker,
                 json_extract(entry, '$.candlesticks[*]') AS items FROM entries)),
staged_bars AS (
    SELECT * EXCLUDE (bar),
           to_timestamp((bar ->> 'end_period_ts')::BIGINT) AS end_period_ts,
           bar ->> 'price' AS price,
           (bar ->> '$.price.open')::INT AS price_open,
           (bar ->> '$.price.high')::INT AS price_high,
           (bar ->> '$.price.low')::INT AS price_low,
           (bar ->> '$.price.close')::INT AS price_close,
           (bar ->> 'volume')::BIGINT AS volume,
           (bar ->> 'open_interest')::BIGINT AS open_interest
    FROM raw_bars),
good_pages AS (
    SELECT * FROM candle_documents
    WHERE doc IS NOT NULL
      AND page_id NOT IN (SELECT page_id FROM entries WHERE (entry ->> 'market_ticker') IS NULL)
      AND page_id NOT IN (
          SELECT page_id FROM staged_bars
          WHERE end_period_ts IS NULL OR price IS NULL OR volume IS NULL OR open_interest IS NULL)),
landed_bars AS (SELECT * FROM staged_bars WHERE page_id IN (SELECT page_id FROM good_pages)),
answered AS (
    SELECT ticker
    FROM (SELECT unnest(string_split(market_tickers, ',')) AS ticker, period_interval
          FROM good_pages WHERE period_interval IN (1, 60, 1440))
    GROUP BY ticker HAVING count(DISTINCT period_interval) = 3)"""

IS_PENDING = (
    "status = 'finalized' AND candles_synced_at IS NULL AND close_time IS NOT NULL"
)

FRAMES = """
frames AS (
    SELECT frame_id, connection_id, received_at,
           doc IS NOT NULL AS is_readable,
           doc ->> 'type' AS message_type,
           (doc ->> 'seq')::BIGINT AS seq,
           doc ->> '$.msg.market_ticker' AS ticker,
           (doc ->> '$.msg.price')::INT AS price,
           (doc ->> '$.msg.yes_bid')::INT AS yes_bid,
           (doc ->> '$.msg.yes_ask')::INT AS yes_ask,
           (doc ->> '$.msg.volume')::BIGINT AS volume,
           (doc ->> '$.msg.open_interest')::BIGINT AS open_interest,
           to_timestamp((doc ->> '$.msg.ts')::BIGINT) AS event_time
    FROM (SELECT DISTINCT *,
                 CASE WHEN json_valid(message)
                      THEN CASE WHEN json_type(message) = 'OBJECT' THEN message::JSON END END AS doc
          FROM ticker_feed)),
updates AS (
    SELECT * FROM frames
    WHERE message_type = 'ticker' AND ticker IS NOT NULL AND event_time IS NOT NULL)"""

BOOKS = """
levels AS (
    SELECT * FROM (
        SELECT snapshot_id, 'yes' AS side, unnest(yes_bids, recursive := true)
        FROM orderbook_snapshots
        UNION ALL
        SELECT snapshot_id, 'no', unnest(no_bids, recursive := true) FROM orderbook_snapshots)
    WHERE price BETWEEN 1 AND 99 AND qty > 0),
books AS (
    SELECT snapshot_id, ticker, captured_at,
           max(price) FILTER (side = 'yes') AS best_bid,
           100 - max(price) FILTER (side = 'no') AS best_ask,
           coalesce(sum(qty) FILTER (side = 'yes'), 0)::BIGINT AS yes_depth,
           coalesce(sum(qty) FILTER (side = 'no'), 0)::BIGINT AS no_depth
    FROM orderbook_snapshots LEFT JOIN levels USING (snapshot_id)
    GROUP BY snapshot_id, ticker, captured_at)"""
