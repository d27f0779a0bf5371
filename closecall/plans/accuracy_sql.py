"""DuckDB reference queries for the accuracy plans."""

from closecall.plans.shared_sql import (
    BOOKS,
    CATEGORIES,
    EXCLUSIVE_PRICES,
    FORECASTS,
    HORIZONS,
    MATCHED_BARS,
    PRICED_HOURS,
    CLEAN_TRADES,
)

_SCORE_AGGREGATES = "avg(error) AS brier_score, count(*) AS n_markets"

BRIER_BY_HORIZON = f"""
WITH {FORECASTS}
SELECT interval_name, minutes_before, {_SCORE_AGGREGATES} FROM forecasts GROUP BY ALL ORDER BY minutes_before
"""

FORECASTS_AT_HORIZONS = f"""
WITH {FORECASTS}
SELECT ticker, minutes_before, forecast, outcome, volume, open_interest FROM forecasts
"""

BRIER_WITHIN_PERIOD = f"""
WITH {HORIZONS},
errors AS (
    SELECT minutes_before, pow(price_close / 100 - (result = 'yes')::INT, 2) AS error
    FROM (FROM markets, horizons) m
    ASOF JOIN (FROM candlesticks WHERE price_close IS NOT NULL) c
      ON m.ticker = c.ticker AND m.period = c.period_interval
     AND m.close_time - to_minutes(m.minutes_before) >= c.end_period_ts
    WHERE result IS NOT NULL AND candles_synced_at IS NOT NULL)
SELECT minutes_before, {_SCORE_AGGREGATES} FROM errors GROUP BY ALL
"""

FORECAST_ATTRITION = f"""
WITH {MATCHED_BARS}
SELECT m.minutes_before,
       CASE WHEN m.result IS NULL THEN 'no_result'
            WHEN m.candles_synced_at IS NULL THEN 'not_synced'
            WHEN m.close_time IS NULL THEN 'no_close_time'
            WHEN b.ticker IS NULL THEN 'no_bar'
            WHEN b.period_interval <> b.period THEN 'other_period'
            WHEN b.price_close IS NULL THEN 'no_price'
            ELSE 'scored' END AS reason,
       count(*) AS n_markets
FROM (FROM markets, horizons) m
LEFT JOIN matched b ON b.ticker = m.ticker AND b.minutes_before = m.minutes_before
GROUP BY ALL
"""

FORECAST_STALENESS = f"""
WITH {FORECASTS},
aged AS (
    SELECT minutes_before,
           epoch_us(close_time - to_minutes(minutes_before)) - epoch_us(end_period_ts) AS age
    FROM forecasts)
SELECT minutes_before, count(*) AS n_markets,
       avg(age // 1000000) AS mean_age_seconds, max(age // 1000000) AS max_age_seconds,
       count(*) FILTER (age > minutes_before::BIGINT * 60000000) AS n_older_than_horizon
FROM aged GROUP BY minutes_before
"""

BRIER_BY_CATEGORY = f"""
WITH {FORECASTS}, {CATEGORIES}
SELECT category, minutes_before, {_SCORE_AGGREGATES} FROM forecasts JOIN categories USING (ticker) GROUP BY ALL
"""

BRIER_BY_MIN_VOLUME = f"""
WITH {FORECASTS}, limits(min_volume) AS (SELECT unnest([100, 1000, 10000, 100000]::BIGINT[]))
SELECT min_volume, minutes_before, {_SCORE_AGGREGATES}
FROM forecasts JOIN limits ON volume >= min_volume GROUP BY ALL
"""

BRIER_BY_MIN_OPEN_INTEREST = f"""
WITH {FORECASTS}, limits(min_open_interest) AS (SELECT unnest([100, 1000, 10000]::BIGINT[]))
SELECT min_open_interest, minutes_before, {_SCORE_AGGREGATES}
FROM forecasts JOIN limits ON open_interest >= min_open_interest GROUP BY ALL
"""

BRIER_BY_MIN_LIQUIDITY = f"""
WITH {FORECASTS}, {BOOKS}, limits(min_liquidity) AS (SELECT unnest([100, 300, 1000]::BIGINT[])),
measured AS (
    SELECT minutes_before, error, yes_depth + no_depth AS liquidity
    FROM forecasts JOIN books USING (ticker)
    WHERE captured_at <= close_time - to_minutes(minutes_before)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, minutes_before ORDER BY captured_at DESC, snapshot_id DESC) = 1)
SELECT min_liquidity, minutes_before, {_SCORE_AGGREGATES}
FROM measured JOIN limits ON liquidity >= min_liquidity GROUP BY ALL
"""

_SCORE_BY_DECILE = f"""
WITH {FORECASTS},
buckets AS (
    SELECT ticker,
           (1 + 10 * (rank() OVER (ORDER BY {{measure}}) - 1) // count(*) OVER ())::INT AS bucket
    FROM markets WHERE result IS NOT NULL AND candles_synced_at IS NOT NULL)
SELECT bucket AS {{measure}}_bucket, minutes_before, {_SCORE_AGGREGATES}
FROM forecasts JOIN buckets USING (ticker) GROUP BY ALL
"""

BRIER_BY_VOLUME_BUCKET = _SCORE_BY_DECILE.format(measure="volume")

BRIER_BY_OPEN_INTEREST_BUCKET = _SCORE_BY_DECILE.format(measure="open_interest")

BRIER_ROLLUP = f"""
WITH {FORECASTS}, {CATEGORIES},
day_ahead AS (
    SELECT *, unnest([0, 1, 2, 3]) AS depth
    FROM forecasts JOIN categories USING (ticker) WHERE minutes_before = 1440)
SELECT depth,
       CASE WHEN depth >= 1 THEN category END AS category,
       CASE WHEN depth >= 2 THEN series_ticker END AS series_ticker,
       CASE WHEN depth >= 3 THEN date_trunc('month', timezone('UTC', close_time))::DATE END
           AS close_month,
       {_SCORE_AGGREGATES}
FROM day_ahead GROUP BY ALL
"""

BRIER_WEIGHTED = f"""
WITH {FORECASTS},
sized AS (
    SELECT *, count(*) OVER (PARTITION BY minutes_before, event_ticker) AS event_size
    FROM forecasts)
SELECT minutes_before, count(*) AS n_markets, count(DISTINCT event_ticker) AS n_events,
       sum(error * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS volume_weighted,
       sum(error / event_size) / n_events AS event_weighted
FROM sized GROUP BY minutes_before
"""

CALIBRATION_CURVE = f"""
WITH {FORECASTS}
SELECT minutes_before, least(greatest(floor(price_close / 10), 0), 9)::INT AS price_bin,
       count(*) AS n_markets, avg(forecast) AS mean_forecast, avg(outcome) AS yes_rate
FROM forecasts GROUP BY ALL
"""

BRIER_DECOMPOSITION = f"""
WITH {FORECASTS},
rates AS (
    SELECT *, avg(outcome) OVER (PARTITION BY minutes_before) AS b,
           avg(outcome) OVER (PARTITION BY minutes_before, price_close) AS r
    FROM forecasts)
SELECT minutes_before, count(*) AS n_markets,
       avg(pow(forecast - r, 2)) AS reliability,
       avg(pow(r - b, 2)) AS resolution,
       avg(b * (1 - b)) AS uncertainty,
       (resolution - reliability) / nullif(uncertainty, 0) AS skill
FROM rates GROUP BY minutes_before
"""

# Compute AUC as the normalized Mann-Whitney U statistic, using mid-ranks for tied forecasts.
FORECAST_AUC_LOG_LOSS = f"""
WITH {FORECASTS},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY minutes_before ORDER BY forecast)
              + (count(*) OVER (PARTITION BY minutes_before, forecast) - 1) / 2 AS mid_rank
    FROM forecasts)
SELECT minutes_before, count(*) AS n_markets,
       (sum(mid_rank * outcome) - sum(outcome) * (sum(outcome) + 1) / 2)
           / nullif(sum(outcome) * sum(1 - outcome), 0) AS auc,
       avg(-ln(least(greatest(if(outcome = 1, forecast, 1 - forecast), 0.01), 0.99))) AS log_loss
FROM ranked GROUP BY minutes_before
"""

BRIER_PAIRED_HORIZONS = f"""
WITH {FORECASTS}
SELECT a.minutes_before AS near_minutes, b.minutes_before AS far_minutes, count(*) AS n_markets,
       avg(a.error) AS near_score, avg(b.error) AS far_score,
       count(*) FILTER (abs(a.price_close - 100 * a.outcome) < abs(b.price_close - 100 * b.outcome))
           AS n_improved
FROM forecasts a JOIN forecasts b ON a.ticker = b.ticker AND a.minutes_before < b.minutes_before
GROUP BY near_minutes, far_minutes
"""

BRIER_ROLLING_TREND = f"""
WITH {FORECASTS},
dated AS (SELECT *, timezone('UTC', close_time)::DATE AS close_date FROM forecasts)
SELECT d.minutes_before, d.close_date,
       count(*) FILTER (f.close_date = d.close_date) AS n_markets,
       avg(error) FILTER (f.close_date = d.close_date) AS brier_score,
       count(*) AS n_markets_28d, avg(error) AS brier_score_28d
FROM (SELECT DISTINCT minutes_before, close_date FROM dated) d
JOIN dated f
  ON f.minutes_before = d.minutes_before AND f.close_date BETWEEN d.close_date - 27 AND d.close_date
GROUP BY d.minutes_before, d.close_date
"""

BIGGEST_UPSETS = f"""
WITH {FORECASTS}, {CATEGORIES},
missed AS (
    SELECT *, abs(price_close::BIGINT - 100 * outcome) AS miss_cents
    FROM forecasts JOIN categories USING (ticker) WHERE minutes_before = 1440)
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY miss_cents DESC, volume DESC, ticker))
           ::INT AS upset_rank,
       ticker, price_close, outcome, miss_cents
FROM missed QUALIFY upset_rank <= 10
"""

BRIER_HOURLY_CURVE = f"""
WITH {PRICED_HOURS},
cutoffs AS (
    SELECT *, close_time - to_hours(hours_before) AS cutoff
    FROM (SELECT *, unnest(range(1, 121))::INT AS hours_before FROM markets)
    WHERE result IS NOT NULL AND candles_synced_at IS NOT NULL)
SELECT hours_before, count(*) AS n_markets,
       avg(pow(price_close / 100 - (result = 'yes')::INT, 2)) AS brier_score,
       count(*) FILTER (end_period_ts < cutoff - to_hours(24)) AS n_stale
FROM cutoffs m ASOF JOIN priced_hours b ON m.ticker = b.ticker AND m.cutoff >= b.end_period_ts
GROUP BY hours_before
"""

BRIER_FROM_TRADES = f"""
WITH {HORIZONS}, {CLEAN_TRADES},
errors AS (
    SELECT minutes_before,
           pow(last(price ORDER BY ts, trade_id) / 100 - (result = 'yes')::INT, 2) AS error
    FROM markets JOIN tape USING (ticker)
    JOIN horizons ON ts <= close_time - to_minutes(minutes_before)
    WHERE result IS NOT NULL GROUP BY ticker, result, minutes_before)
SELECT minutes_before, {_SCORE_AGGREGATES} FROM errors GROUP BY ALL
"""

EXCLUSIVE_EVENT_SCORES = f"""
WITH {EXCLUSIVE_PRICES},
shares AS (
    SELECT *, price / sum(price) OVER (PARTITION BY event_ticker) AS share FROM exclusive_prices)
SELECT event_ticker, count(*) AS n_markets, sum(price)::BIGINT AS price_sum,
       sum(pow(share - outcome, 2)) AS brier_score,
       max(price) FILTER (outcome = 1) > max(price) FILTER (outcome = 0) AS favourite_won
FROM shares GROUP BY event_ticker HAVING sum(outcome) = 1
"""
