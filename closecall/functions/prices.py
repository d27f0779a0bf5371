"""Expressions for implied probabilities and forecast error metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log, try_divide, when

# A contract pays 100 cents, so it trades from 1 to 99.
PAYOUT_CENTS = 100
MIN_PRICE = 1
MAX_PRICE = 99

SIDES = ("yes", "no")


def is_tradable(price: Column, qty: Column) -> Column:
    """Check that a trade or book level has a valid price and size. Nulls follow SQL AND logic."""
    return price.between(MIN_PRICE, MAX_PRICE) & (qty > 0)


def clamp(value: Column, lower: float = MIN_PRICE, upper: float = MAX_PRICE) -> Column:
    """Clamp a value to a range, by default the tradable price range. Nulls are preserved."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def implied_probability(price_col: str = "price_close") -> Column:
    """Convert a price in cents to the implied probability of a yes outcome."""
    return col(price_col) / PAYOUT_CENTS


def log_odds(probability: Column) -> Column:
    """Return the natural log-odds of a probability after clamping it to the tradable range."""
    clamped = clamp(probability, MIN_PRICE / PAYOUT_CENTS, MAX_PRICE / PAYOUT_CENTS)
    return log(clamped / (1 - clamped))


def outcome(result_col: str = "result") -> Column:
    """Return 1 if the result is exactly `yes`, otherwise 0."""
    return when(col(result_col) == "yes", 1).otherwise(0)


def miss(price_col: str = "price_close") -> Column:
    """Return the absolute error in cents between a price and the payout for the row's `outcome`."""
    return F.abs(col(price_col) - col("outcome").cast("long") * PAYOUT_CENTS)


def squared_miss(price_col: str = "price_close") -> Column:
    """Return the squared error (`miss` squared) as a double.

    The values are integers, which doubles sum exactly, so scores do not depend on partitioning.
    Unlike longs, doubles cannot overflow on an extreme price.
    """
    abs_error = miss(price_col).cast("double")
    return abs_error * abs_error


def mean_squared_error(sum_squared_error: Column, weight: Column) -> Column:
    """Convert a sum of `squared_miss` to an MSE of probabilities; null if the weight is zero."""
    return try_divide(sum_squared_error, weight.cast("double") * PAYOUT_CENTS**2)


def brier_score(price_col: str = "price_close") -> Column:
    """Aggregate to the mean of (forecast - outcome) squared. 0 is perfect; a coin flip is 0.25."""
    return mean_squared_error(F.sum(squared_miss(price_col)), count(price_col))
