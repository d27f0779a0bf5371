"""DuckDB reference query for isotonic recalibration, the only model with a closed form."""

from closecall.plans.shared_sql import FORECASTS

# Max-min formula for isotonic regression: the fitted value at price p is the maximum over
# low <= p of the minimum over high >= p of the yes rate for prices in [low, high].
ISOTONIC_RECALIBRATION = f"""
WITH {FORECASTS},
prices AS (
    SELECT minutes_before, price_close, count(*) AS n_markets, sum(outcome) AS n_yes
    FROM forecasts GROUP BY ALL),
ranges AS (
    SELECT b.minutes_before, a.price_close AS low, b.price_close, b.n_markets,
           sum(b.n_yes) OVER so_far / sum(b.n_markets) OVER so_far AS rate
    FROM prices a
    JOIN prices b ON a.minutes_before = b.minutes_before AND a.price_close <= b.price_close
    WINDOW so_far AS (PARTITION BY a.minutes_before, a.price_close ORDER BY b.price_close))
SELECT minutes_before, price_close, n_markets, max(smallest) AS probability
FROM (SELECT *, min(rate) OVER (PARTITION BY minutes_before, low ORDER BY price_close DESC)
                AS smallest
      FROM ranges)
GROUP BY ALL
"""
