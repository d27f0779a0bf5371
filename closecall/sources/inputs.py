"""Batch and streaming readers for the collector's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closecall import schemas
from closecall.schemas import TableSpec
from closecall.session import apply_runtime_settings
from closecall.sources.files import escape_glob, glob

INPUT_FORMATS = ("parquet", "json")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


class InputTables:
    """Reader for a directory with one `<table>.parquet` file or subdirectory per table.

    With `file_format="json"` the tables are JSON Lines named `<table>.json`. Missing market,
    candlestick and sync metadata tables are read as empty; any other missing table is an error.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet"):
        if file_format not in INPUT_FORMATS:
            raise ValueError(
                f"file_format must be one of {INPUT_FORMATS}, not {file_format!r}"
            )
        self.spark = apply_runtime_settings(spark)
        self.folder = str(folder).rstrip("/")
        self.file_format = file_format

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the full table with its declared schema."""
        file_name = f"{spec.name}.{self.file_format}"
        if spec in schemas.STORED_TABLES and not glob(
            self.spark, self.folder, file_name
        ):
            return empty_table(self.spark, spec.schema)
        reader = self.spark.read.schema(spec.schema).option("mode", "FAILFAST")
        return reader.format(self.file_format).load(
            f"{escape_glob(self.folder)}/{file_name}"
        )

    def stream(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, oldest file first."""
        reader = self.spark.readStream.schema(spec.schema).option("mode", "FAILFAST")
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a literal path to a single file but accepts a glob.
        pattern = f"{escape_glob(self.folder)}/{{{spec.name}.{self.file_format}}}"
        return reader.format(self.file_format).load(pattern)

    @property
    def markets(self) -> DataFrame:
        return self.read(schemas.MARKETS)

    @property
    def candles(self) -> DataFrame:
        return self.read(schemas.CANDLESTICKS)

    @property
    def metadata(self) -> DataFrame:
        return self.read(schemas.SYNC_METADATA)

    @property
    def market_pages(self) -> DataFrame:
        return self.read(schemas.MARKET_PAGES)

    @property
    def candle_pages(self) -> DataFrame:
        return self.read(schemas.CANDLE_PAGES)

    @property
    def events(self) -> DataFrame:
        return self.read(schemas.MARKET_EVENTS)

    @property
    def series(self) -> DataFrame:
        return self.read(schemas.MARKET_SERIES)

    @property
    def trades(self) -> DataFrame:
        return self.read(schemas.TRADES)

    @property
    def feed(self) -> DataFrame:
        return self.read(schemas.TICKER_FEED)

    @property
    def books(self) -> DataFrame:
        return self.read(schemas.ORDERBOOK_SNAPSHOTS)
