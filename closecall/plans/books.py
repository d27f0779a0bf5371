"""Plans that analyze order books and quotes."""

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics import liquidity
from closecall.sources.inputs import InputTables


def orderbook_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute best bid and ask, spread, depth and imbalance for each order-book snapshot."""
    return liquidity.compute_book_features(InputTables(spark, data_dir).books)


def orderbook_imbalance_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether order-book imbalance predicts outcomes beyond the mid price."""
    inputs = InputTables(spark, data_dir)
    return liquidity.compute_imbalance_signal(inputs.markets, inputs.books)


def orderbook_fill_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of filling orders for 100 and 1,000 yes contracts against each snapshot."""
    return liquidity.compute_fill_costs(InputTables(spark, data_dir).books)


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's time-weighted average bid-ask spread from the feed."""
    return liquidity.compute_time_weighted_spreads(InputTables(spark, data_dir).feed)
