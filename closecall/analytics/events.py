"""Event-level analytics across the markets of each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    exp,
    isnotnull,
    lit,
    log,
    sequence,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from closecall.analytics.forecasts import collect_hourly_prices, priced_hours
from closecall.functions.prices import PAYOUT_CENTS, clamp, outcome
from closecall.operators.joins import prepare_for_skewed_join
from closecall.operators.merge import semi_join

# Newton's method needs about ten iterations for the most skewed prices; the rest is a safety margin.
_NEWTON_STEPS = 40
_NEWTON_TOLERANCE = 1e-13


def exclusive_prices(
    events: DataFrame, markets: DataFrame, candles: DataFrame, hours_before: int = 24
) -> DataFrame:
    """Return all markets of mutually exclusive events with their `outcome` and `price`.

    The price is clamped to the tradable range, and is null if the market is unpriced.
    """
    exclusive_markets = semi_join(
        markets, events.filter("mutually_exclusive"), ["event_ticker"]
    )
    prices = collect_hourly_prices(exclusive_markets, candles, [hours_before], "prices")
    return exclusive_markets.join(prices, "ticker", "left").select(
        "ticker",
        "event_ticker",
        outcome().alias("outcome"),
        clamp(col("prices")[0]).alias("price"),
    )


def compute_multiclass_brier_scores(prices: DataFrame) -> DataFrame:
    """Compute the multiclass Brier score of each fully priced, multi-market, single-winner event.

    With normalized prices s = price / price_sum, the score is the sum of s squared over the losers
    plus (1 - s) squared for the winner. This needs only sums, so an event's markets never have to
    be collected into one partition.
    """
    price = col("price")
    is_winner = col("outcome") == 1
    event_stats = prices.groupBy("event_ticker").agg(
        count("*").alias("n_markets"),
        F.sum(price).alias("price_sum"),
        F.max(when(is_winner, price)).alias("winner"),
        F.max(when(~is_winner, price)).alias("best_loser"),
        F.sum(when(~is_winner, price * price)).alias("loser_squares"),
        (bool_and(price.isNotNull()) & (count_if(is_winner) == 1)).alias("is_scorable"),
    )
    total = col("price_sum")
    winner_price = col("winner")
    return event_stats.filter(col("is_scorable") & (col("n_markets") > 1)).select(
        "event_ticker",
        "n_markets",
        "price_sum",
        ((col("loser_squares") + (total - winner_price) ** 2) / total**2).alias(
            "brier_score"
        ),
        (winner_price > col("best_loser")).alias("favourite_won"),
    )


def _solve_power_exponent(levels: Column) -> Column:
    """Solve for the k at which the sum of n * exp(k * log_chance) over `levels` is 1.

    The logarithm of that sum is convex and decreasing in k, so Newton's method converges from 0
    without overshooting. Iterations after convergence are no-ops.
    """

    def make_state(exponent: Column, previous: Column) -> Column:
        return struct(exponent.alias("exponent"), previous.alias("last"))

    def make_sums(mass: Column, slope: Column) -> Column:
        return struct(mass.alias("mass"), slope.alias("slope"))

    def newton_step(state: Column, _step: Column) -> Column:
        k = state["exponent"]

        def add_level(acc: Column, level: Column) -> Column:
            mass = level["n"] * exp(k * level["log_chance"])
            return make_sums(
                acc["mass"] + mass, acc["slope"] + mass * level["log_chance"]
            )

        def update_exponent(acc: Column) -> Column:
            return make_state(k - log(acc["mass"]) * acc["mass"] / acc["slope"], k)

        next_state = aggregate(
            levels, make_sums(lit(0.0), lit(0.0)), add_level, update_exponent
        )
        return when(k - state["last"] > _NEWTON_TOLERANCE * k, next_state).otherwise(
            state
        )

    steps = sequence(lit(1), lit(_NEWTON_STEPS))
    return aggregate(steps, make_state(lit(0.0), lit(-1.0)), newton_step)["exponent"]


def compute_fair_prices(prices: DataFrame) -> DataFrame:
    """Normalize each fully priced event's probabilities to sum to one, using the power method.

    The exponent is solved from the event's market count per price, which has at most 99 entries.
    """
    probability = col("price") / PAYOUT_CENTS
    level = struct(log(probability).alias("log_chance"), "n")
    exponents = (
        prices.groupBy("event_ticker", "price")
        .agg(count("*").alias("n"))
        .groupBy("event_ticker")
        .agg(
            sort_array(collect_list(level)).alias("levels"),
            (bool_and(isnotnull("price")) & (F.sum("n") > 1)).alias("is_solvable"),
        )
        .filter("is_solvable")
        .select("event_ticker", _solve_power_exponent(col("levels")).alias("exponent"))
    )
    return prices.join(prepare_for_skewed_join(exponents), "event_ticker").select(
        "ticker",
        "event_ticker",
        "price",
        "exponent",
        F.pow(probability, "exponent").alias("fair_probability"),
    )


def compute_comovement(
    markets: DataFrame, candles: DataFrame, min_hours: int = 10
) -> DataFrame:
    """Correlate each market's hourly price with the mean price of the other markets in its event.

    A value far from 0 means that the market's score is not independent evidence. Using the
    leave-one-out mean keeps the cost linear in the size of an event, whereas pairwise correlations
    would be quadratic. The correlation is null if either series is constant.
    """
    hour_keys = ["event_ticker", "end_period_ts"]
    price = col("price_close")
    peer_mean = col("others")
    prices = priced_hours(candles).join(
        markets.select("ticker", "event_ticker"), "ticker"
    )
    hourly_totals = (
        prices.groupBy(*hour_keys)
        .agg(F.sum(price).alias("total"), (count("*") - 1).alias("n_siblings"))
        .filter(col("n_siblings") > 0)
    )
    both_vary = (F.min(price) < F.max(price)) & (F.min(peer_mean) < F.max(peer_mean))
    pearson = try_divide(
        covar_pop(price, peer_mean), stddev_pop(price) * stddev_pop(peer_mean)
    )
    return (
        prices.join(prepare_for_skewed_join(hourly_totals), hour_keys)
        .withColumn("others", (col("total") - price) / col("n_siblings"))
        .groupBy("event_ticker", "ticker")
        .agg(
            count("*").alias("n_hours"),
            avg("n_siblings").alias("mean_siblings"),
            when(both_vary, pearson).alias("correlation"),
        )
        .filter(col("n_hours") >= min_hours)
    )
