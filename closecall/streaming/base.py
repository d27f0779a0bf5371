"""Base class and shared helpers for streaming jobs.

Late rows must never be dropped, and duplicates can arrive at any time. That rules out a watermark,
and a state store without one grows indefinitely. Unbounded state is therefore persisted in tables,
from which each micro-batch reads only the weekly partitions it affects.

Spark replays interrupted micro-batches. Each write therefore uses the batch label as an idempotency
key, and the deduplication ledger is written last.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from typing import ClassVar, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from closecall.operators.grouping import Grouping
from closecall.operators.merge import merge_partial_aggregates, semi_join
from closecall.schemas import TableSpec
from closecall.session import cached, apply_runtime_settings
from closecall.sources.inputs import InputTables
from closecall.sources.tables import DatePartitioning, KeyedTable, Table

AnyTable = TypeVar("AnyTable", bound=Table)


class StreamJob(ABC):
    """A streaming job that maintains tables in `<folder>/<name>`.

    A new instance with the same folder resumes from the existing checkpoint.
    """

    name: ClassVar[str]
    sources: ClassVar[tuple[TableSpec, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_runtime_settings(spark)
        self.folder = f"{str(folder).rstrip('/')}/{self.name}"
        self.tables: list[Table] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from one input stream per source."""

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of `prepare` output. A replayed batch has the same label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output from its tables."""

    def streams(
        self, inputs: InputTables, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Open a file stream from `inputs` for each of the job's sources."""
        return [inputs.stream(spec, files_per_batch) for spec in self.sources]

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        compact_every: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. `1 minute`), or else `availableNow`.

        Each batch adds a directory to each table, so long-running jobs should set `compact_every`
        to compact after that many batches. Unchanged weekly partitions are not rewritten.
        """

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # Batch ids reset with a new checkpoint, so the label also includes the query id.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch, f"{query_id}-{batch_id}")
            if compact_every and (batch_id + 1) % compact_every == 0:
                for table in self.tables:
                    table.compact_changes()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(write_batch)
            .start()
        )

    def catch_up(
        self, inputs: InputTables, files_per_batch: int | None = None
    ) -> DataFrame:
        """Process all available files in `inputs`, stop, and return the result."""
        self.start(*self.streams(inputs, files_per_batch)).awaitTermination()
        return self.result()

    def _open(
        self,
        table_cls: type[AnyTable],
        name: str,
        schema: str,
        key: Sequence[str] = (),
        by_week_of: str | None = None,
    ) -> AnyTable:
        partitioning = DatePartitioning(by_week_of) if by_week_of else None
        table = table_cls(
            self.spark, f"{self.folder}/{name}", schema, key, split=partitioning
        )
        self.tables.append(table)
        return table

    def _open_ledger(self, id_col: str, arrival_col: str) -> Table:
        """Open the table of seen ids for `first_arrivals`. Duplicates must match on `arrival_col`."""
        return self._open(
            Table,
            "seen",
            f"{id_col} bigint, {arrival_col} timestamp",
            [id_col],
            arrival_col,
        )


def select_new_rows(
    batch: DataFrame, ledger: Table, by: Sequence[str] = ()
) -> DataFrame:
    """Return the deduplicated rows of `batch` that are not yet in `ledger`.

    Passing `by` costs an extra pass over the batch, but bounds the task size and partitions the
    result so that aggregating by those columns needs no additional shuffle.
    """
    new_rows = ledger.absent(batch)
    if not by:
        return new_rows.distinct()
    return Grouping.of(batch, by).aggregate(new_rows, lambda df: df.distinct())


@contextmanager
def first_arrivals(
    batch: DataFrame, ledger: Table, label: str, by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Yield the rows from `select_new_rows`, and append them to `ledger` if the block succeeds."""
    # Cache the batch if the ledger exists, since finding the affected partitions takes another scan.
    batch_cache = cached(batch) if ledger.exists() else nullcontext()
    with batch_cache, cached(select_new_rows(batch, ledger, by)) as new_rows:
        yield new_rows
        ledger.append(new_rows, label)


def upsert_aggregates(
    table: KeyedTable,
    partials: DataFrame,
    merge_exprs: Mapping[str, Column],
    label: str,
) -> None:
    """Merge a batch's partial aggregates into `table` by key, using `merge_partial_aggregates`."""
    merged = merge_partial_aggregates(partials, table.key, merge_exprs)
    if table.exists():
        existing = semi_join(table.read_near(partials), merged, table.key)
        merged = merge_partial_aggregates(
            existing.unionByName(merged), table.key, merge_exprs
        )
    table.upsert(merged, label)
