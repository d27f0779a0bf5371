"""Ingest the raw trade tape into a clean trades table, with load stats covering every input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from closecall.functions.times import utc_date
from closecall.schemas import TRADES
from closecall.session import cached
from closecall.sources.tables import DatePartitioning, Table
from closecall.sources.tape import is_late, rejection_reason

_LOAD_STATS_SCHEMA = """
    trade_date date, n_rows bigint, n_repeats bigint, n_rejected bigint, n_written bigint,
    n_late bigint, contracts bigint
"""


class TradeArchive:
    """Valid `trades` by UTC date, `rejected` trades with reasons, and last-load stats (`account`)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        partitioning = DatePartitioning("ts", days=1, column="trade_date")
        rejected_schema = f"{TRADES.schema.toDDL()}, reason string"
        self.trades = Table(
            spark,
            f"{base_dir}/trades",
            TRADES.schema,
            TRADES.key,
            split=partitioning,
            sort_by=["ticker"],
        )
        self.rejected = Table(
            spark, f"{base_dir}/rejected_trades", rejected_schema, TRADES.key
        )
        self.account = Table(spark, f"{base_dir}/trade_account", _LOAD_STATS_SCHEMA)

    def load(self, raw_trades: DataFrame) -> DataFrame:
        """Deduplicate and append trades that are not yet stored, and return daily load stats.

        Only the date partitions present in `raw_trades` are scanned for existing trades.
        """
        deduplicated = raw_trades.groupBy(*TRADES.columns).agg(
            count("*").alias("copies")
        )
        is_valid = isnull("reason")
        with cached(deduplicated.withColumn("reason", rejection_reason())) as trades:
            self.rejected.append(self.rejected.absent(trades.filter(~is_valid)))
            self.trades.append(self.trades.absent(trades.filter(is_valid)))
            self.account.replace(
                trades.groupBy(utc_date("ts").alias("trade_date")).agg(
                    F.sum("copies").alias("n_rows"),
                    F.sum(col("copies") - 1).alias("n_repeats"),
                    count_if(~is_valid).alias("n_rejected"),
                    count_if(is_valid).alias("n_written"),
                    count_if(is_valid & is_late()).alias("n_late"),
                    F.sum(when(is_valid, col("qty")).otherwise(0)).alias("contracts"),
                )
            )
        return self.account.read()
