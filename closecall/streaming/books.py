"""Streaming job that archives order book snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
)

from closecall.functions.books import price_ladder, tradable_levels
from closecall.functions.prices import SIDES
from closecall.schemas import ORDERBOOK_SNAPSHOTS
from closecall.sources.tables import KeyedTable, Table
from closecall.sources.tape import rejection_reason
from closecall.streaming.base import StreamJob, upsert_aggregates

_BOOK_KEY = ["ticker", "captured_at"]
_SNAPSHOT_KEY = [*_BOOK_KEY, "snapshot_id"]


class BookArchive(StreamJob):
    """Maintains one cleaned order book per market and capture time.

    The snapshot with the highest id is kept, even if it is empty. Each book is a single row, so a
    later snapshot replaces it entirely, and a batch reads only the weekly partitions it affects.
    Levels without a tradable price and quantity are written to `rejected_levels`.
    """

    name = "book_archive"
    sources = (ORDERBOOK_SNAPSHOTS,)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        rejected_schema = """
            ticker string, captured_at timestamp, snapshot_id bigint, side string, price int,
            qty bigint, level_no int, reason string
        """
        book_schema = ORDERBOOK_SNAPSHOTS.schema.toDDL()
        self.books = self._open(
            KeyedTable, "books", book_schema, _BOOK_KEY, by_week_of="captured_at"
        )
        self.rejected_levels = self._open(
            Table, "rejected", rejected_schema, by_week_of="captured_at"
        )

    def prepare(self, snapshots: DataFrame) -> DataFrame:
        return snapshots

    def process(self, batch: DataFrame, label: str) -> None:
        levels = _explode_levels(batch).withColumn("reason", rejection_reason())
        self.rejected_levels.append(levels.filter(isnotnull("reason")), label)

        bid_cols = [f"{side}_bids" for side in SIDES]
        cleaned = batch.withColumns(
            {name: tradable_levels(name) for name in bid_cols}
        ).withColumns({name: price_ladder(col(name)) for name in bid_cols})
        merge_exprs = {
            name: max_by(name, "snapshot_id") for name in ("snapshot_id", *bid_cols)
        }
        upsert_aggregates(self.books, cleaned, merge_exprs, label)

    def result(self) -> DataFrame:
        """Return one row per book, side and price, with `level_no` counted from the highest bid."""
        return _explode_levels(self.books.read())

    def empty_books(self) -> DataFrame:
        """Return the keys of snapshots with no valid levels on either side."""
        n_levels = size("yes_bids") + size("no_bids")
        return self.books.read().filter(n_levels == 0).select(_SNAPSHOT_KEY)


def _explode_levels(books: DataFrame) -> DataFrame:
    def build_side_struct(side: str) -> Column:
        return struct(lit(side).alias("side"), col(f"{side}_bids").alias("levels"))

    return (
        books.select(*_SNAPSHOT_KEY, inline(array(*map(build_side_struct, SIDES))))
        .select(*_SNAPSHOT_KEY, "side", posexplode("levels").alias("position", "level"))
        .select(
            *_SNAPSHOT_KEY, "side", "level.*", (col("position") + 1).alias("level_no")
        )
    )
