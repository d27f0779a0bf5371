"""Storage for the tables maintained by the sync jobs, under a single directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from closecall.schemas import CANDLESTICKS, MARKETS, SYNC_METADATA, TableSpec
from closecall.session import cached, new_work_dir, apply_runtime_settings
from closecall.sources.inputs import InputTables
from closecall.sources.page_index import (
    CANDLE_PAGE_SUMMARY_SCHEMA,
    MARKET_PAGE_SUMMARY_SCHEMA,
)
from closecall.sources.pages import PAGE_LEVEL_ELEMENT_NO
from closecall.sources.tables import DatePartitioning, KeyedTable, Table

_QUARANTINE_SCHEMA = (
    "source string, page_id bigint, element_no int, fetched_at timestamp, reason string"
)


class Store:
    """The market, candlestick, sync metadata, quarantine and page index tables.

    A store can be layered on the tables in `base`, which it reads in place and never modifies.
    It must then be opened with the same base until it has been compacted. No state is held in
    memory, so two `Store` instances on the same directory see the same tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, base: InputTables | None = None
    ):
        self.spark = apply_runtime_settings(spark)
        self.folder = str(folder).rstrip("/")

        def open_table(table_cls: type[Table], spec: TableSpec, **layout_options):
            base_df = base.read(spec) if base else None
            path = f"{self.folder}/{spec.name}"
            return table_cls(
                spark, path, spec.schema, spec.key, base=base_df, **layout_options
            )

        self.markets: KeyedTable = open_table(KeyedTable, MARKETS)
        self.metadata: KeyedTable = open_table(KeyedTable, SYNC_METADATA)
        self.candles: Table = open_table(
            Table,
            CANDLESTICKS,
            split=DatePartitioning("end_period_ts"),
            sort_by=("period_interval", "ticker"),
        )
        self.quarantine = Table(
            spark,
            f"{self.folder}/quarantine",
            _QUARANTINE_SCHEMA,
            ("source", "page_id", "element_no"),
        )
        self.market_page_index = Table(
            spark,
            f"{self.folder}/market_page_index",
            MARKET_PAGE_SUMMARY_SCHEMA,
            ["page_id"],
        )
        self.candle_page_index = Table(
            spark,
            f"{self.folder}/candle_page_index",
            CANDLE_PAGE_SUMMARY_SCHEMA,
            ["page_id"],
        )

    def create_missing(self) -> None:
        """Create the market, candlestick and sync metadata tables if they do not exist."""
        tables = (self.markets, self.candles, self.metadata)
        if any(table.lacks_its_start() for table in tables):
            raise ValueError(
                f"{self.folder} continues from a base, which must be given too"
            )
        for table in tables:
            table.create()

    def compact(self) -> list[str]:
        """Rewrite each table as one load, and return the folders that are no longer needed."""
        indexes = (self.market_page_index, self.candle_page_index)
        tables = (self.markets, self.candles, self.metadata, self.quarantine, *indexes)
        for table in tables:
            table.compact()
        return [folder for table in tables for folder in table.unused_folders()]

    def new_rejects(self, source: TableSpec, scanned_df: DataFrame) -> DataFrame:
        """Return quarantine rows for invalid pages and elements that are not yet quarantined.

        Quarantine rows only reference the source table, which retains the raw payload.
        """
        rejects_df = scanned_df.filter(isnotnull("problem")).withColumn(
            "source", lit(source.name)
        )
        if "element_no" not in rejects_df.columns:
            rejects_df = rejects_df.withColumn("element_no", lit(PAGE_LEVEL_ELEMENT_NO))
        rejects_df = rejects_df.withColumnRenamed("problem", "reason").select(
            self.quarantine.columns
        )
        return self.quarantine.absent(rejects_df)

    def set_aside(self, source: TableSpec, scanned_df: DataFrame) -> int:
        """Append the rows from `new_rejects` to the quarantine table and return their count."""
        with cached(self.new_rejects(source, scanned_df)) as new_rejects_df:
            n_new_rejects = new_rejects_df.count()
            if n_new_rejects:
                self.quarantine.append(new_rejects_df)
        return n_new_rejects


def create_work_store(spark: SparkSession, base: InputTables | None = None) -> Store:
    """Create a store in the shared work directory for a one-off run."""
    return Store(spark, new_work_dir(spark, "store"), base)
