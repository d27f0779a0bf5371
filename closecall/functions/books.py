"""Expressions over one side of an order book, an array of (price, qty) levels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    coalesce,
    exists,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from closecall.functions.prices import PAYOUT_CENTS, is_tradable


def _is_tradable_level(level: Column) -> Column:
    return is_tradable(level["price"], level["qty"])


def tradable_levels(side: str) -> Column:
    """Return the levels with a tradable price and size, or an empty array for a null side."""
    return coalesce(F.filter(side, _is_tradable_level), array())


def has_tradable_level(side: str) -> Column:
    """Return a predicate matching sides whose `tradable_levels` are not empty."""
    return exists(side, _is_tradable_level)


def best_price(levels: Column) -> Column:
    """Return the highest bid, or null for an empty side."""
    return array_max(levels["price"])


def depth(levels: Column) -> Column:
    """Return the total number of contracts resting on a side."""
    return aggregate(levels["qty"], lit(0).cast("long"), lambda total, qty: total + qty)


def depth_at(levels: Column, price: Column) -> Column:
    """Return the number of contracts resting at the given price."""
    return depth(F.filter(levels, lambda level: level["price"] == price))


def price_ladder(levels: Column) -> Column:
    """Return one level per price, highest first, summing the quantities of duplicate prices."""

    def aggregate_level(price: Column) -> Column:
        return struct(price.alias("price"), depth_at(levels, price).alias("qty"))

    prices = array_distinct(levels["price"])
    has_duplicates = size(prices) < size(levels)
    unique_levels = when(has_duplicates, transform(prices, aggregate_level)).otherwise(
        levels
    )
    return sort_array(unique_levels, asc=False)


def simulate_market_buy(levels: Column, order_qty: Column) -> Column:
    """Simulate filling a market buy order against the opposite side's bids, cheapest first.

    A bid at p is equivalent to an offer for the opposite contract at 100 - p. Returns a struct of
    `filled_qty`, `cost_cents` and `worst_price`.
    """

    def build_fill(qty: Column, cost: Column, worst_price: Column) -> Column:
        return struct(
            qty.alias("filled_qty"),
            cost.alias("cost_cents"),
            worst_price.alias("worst_price"),
        )

    def consume_level(acc: Column, level: Column) -> Column:
        qty = least(level["qty"], order_qty - acc["filled_qty"])
        price = PAYOUT_CENTS - level["price"]
        updated_fill = build_fill(
            acc["filled_qty"] + qty, acc["cost_cents"] + qty * price, price
        )
        return when(qty > 0, updated_fill).otherwise(acc)

    zero = lit(0).cast("long")
    empty_fill = build_fill(zero, zero, lit(None).cast("int"))
    return aggregate(sort_array(levels, asc=False), empty_fill, consume_level)
