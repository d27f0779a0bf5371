"""Parquet output tables with atomic writes.

Plain Parquet has no `MERGE`, and an interrupted overwrite can corrupt a table. Each write therefore
goes to a new `load=<number>-<kind>-<label>` subdirectory, and readers only see loads committed with
Spark's `_SUCCESS` marker. Write cost is proportional to the changed rows, interrupted writes are
invisible, and no files are ever deleted. Concurrent writers are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from closecall.functions.conditions import in_time_range
from closecall.functions.times import (
    DAY,
    from_micros,
    timestamp_literal,
    period_start,
    add_micros,
    utc_date,
)
from closecall.operators.merge import anti_join, latest_per_key
from closecall.session import default_setting
from closecall.sources.files import escape_glob, glob
from closecall.sources.inputs import empty_table

_KIND_FULL = "full"
_KIND_CHANGE = "change"
_KIND_DATES = "dates"
_DEFAULT_LABEL = "job"

# The leading underscore makes Spark ignore this metadata table when scanning the enclosing load.
_LIVE_DATES_PATH = "_live/dates"
_DATES_SCHEMA = "date string, number long, kind string"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Some clusters disable the `_SUCCESS` marker by default.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Spark's default INT96 timestamps have no statistics, which prevents data skipping on time filters.
_TIMESTAMP_TYPE_SETTING = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


@dataclass(frozen=True)
class DatePartitioning:
    """Partitioning into `column=<date>` directories, each covering `days` UTC days of `time`."""

    time: str
    days: int = 7
    column: str = "week"

    def folder_of(self, time_col: str | Column) -> Column:
        return utc_date(period_start(time_col, self.days * DAY))


class _Load(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @classmethod
    def at(cls, path: str) -> "_Load":
        number, kind, label = path.rpartition("/load=")[2].split("-", 2)
        return cls(int(number), kind, label, path)


def _write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    with default_setting(df.sparkSession, *_TIMESTAMP_TYPE_SETTING):
        df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )


class Table:
    """An append-only table.

    `base` holds the initial rows, which are read in place rather than copied. Files are sorted by
    `sort_by` and then by the partition timestamp, so filters on those columns can skip row groups.
    Writes with a `label` are idempotent: repeating one, as a replayed micro-batch does, is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        *,
        split: DatePartitioning | None = None,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.columns = self.schema.fieldNames()
        self.key = list(key)
        self.split = split
        self.partition_by = [*partition_by, *([split.column] if split else [])]
        self.file_order = [
            *self.partition_by,
            *sort_by,
            *([split.time] if split else []),
        ]
        self.base = base

    def exists(self) -> bool:
        """Return whether the table has a base or a committed load."""
        return self.base is not None or bool(self._finished())

    def lacks_its_start(self) -> bool:
        """Return whether the table has incremental loads but neither a base nor a full load."""
        return self.base is None and any(
            load.kind != _KIND_FULL for load in self._live()[:1]
        )

    def create(self) -> None:
        """Create an empty table with this schema if it does not exist."""
        if not self.exists():
            _write_parquet(
                empty_table(self.spark, self.schema),
                self._next_folder(_KIND_FULL, _DEFAULT_LABEL),
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._read(lit(True), lit(True))

    def read_since(self, start: datetime) -> DataFrame:
        """Return rows with a partition timestamp at or after `start`, pruning older partitions."""
        partition_filter = col(self.split.column) >= self.split.folder_of(
            timestamp_literal(start)
        )
        return self._read(in_time_range(self.split.time, start), partition_filter)

    def read_near(
        self, df: DataFrame, time_col: str | None = None, margin: int = 0
    ) -> DataFrame:
        """Return rows with a partition timestamp within `margin` of any `time_col` value in `df`.

        The result may include other rows too. Partition pruning keeps the cost of a small update
        independent of the table's history. `margin` must be shorter than one partition's interval.
        """
        if self.split is None or not self.exists():
            return self.read()
        time_col = time_col or self.split.time
        bounds = explode(
            array(
                add_micros(time_col, -margin),
                col(time_col),
                add_micros(time_col, margin),
            )
        )
        min_micros, max_micros, partition_dates = (
            df.select(bounds.alias("edge"))
            .agg(
                unix_micros(F.min("edge")),
                unix_micros(F.max("edge")),
                collect_set(self.split.folder_of("edge")),
            )
            .first()
        )
        if not partition_dates:
            return empty_table(self.spark, self.schema)
        time_filter = in_time_range(
            self.split.time, from_micros(min_micros), from_micros(max_micros)
        )
        return self._read(time_filter, col(self.split.column).isin(partition_dates))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df` to the table."""
        self._write(df.select(self.columns), _KIND_CHANGE, label)

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not yet in the table."""
        return anti_join(df, self.read_near(df), self.key)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._write(df.select(self.columns), _KIND_FULL, label)

    def compact(self) -> None:
        """Rewrite the table as a single full load that supersedes its base and all older loads."""
        self.replace(self.read())

    def compact_changes(self) -> None:
        """Compact only the date partitions that are fragmented across multiple loads.

        The new partitions supersede all earlier ones for the same dates. A table that has a base or
        is not partitioned by date alone is rewritten in full, if it has multiple loads.
        """
        if self.base is not None or not self.split or len(self.partition_by) > 1:
            if len(self._live()) > 1:
                self.compact()
            return
        load_counts = self._live_dates(self._since_last_full()).groupBy("date").count()
        if fragmented_dates := [
            row.date for row in load_counts.filter(col("count") > 1).collect()
        ]:
            self._write(
                self._read(lit(True), self._folder_date().isin(fragmented_dates)),
                _KIND_DATES,
                None,
            )
            loads = self._since_last_full()
            _write_parquet(
                self._live_dates(loads), f"{loads[-1].path}/{_LIVE_DATES_PATH}"
            )

    def unused_folders(self) -> list[str]:
        """List uncommitted or fully superseded load directories for a retention policy to delete."""
        live_numbers = {load.number for load in self._live()}
        load_paths = glob(self.spark, self.path, "load=*")
        return [
            path for path in load_paths if _Load.at(path).number not in live_numbers
        ]

    def _finished(self) -> list[_Load]:
        markers = glob(self.spark, self.path, "load=*/_SUCCESS")
        return sorted(_Load.at(marker.removesuffix("/_SUCCESS")) for marker in markers)

    def _since_last_full(self) -> list[_Load]:
        loads = self._finished()
        last_full_index = max(
            (i for i, load in enumerate(loads) if load.kind == _KIND_FULL), default=0
        )
        return loads[last_full_index:]

    def _folder_date(self) -> Column:
        return coalesce(col(self.split.column).cast("string"), lit(_NULL_PARTITION))

    def _dates_in(self, loads: list[_Load]) -> DataFrame:
        """Map partition dates to loads, using the last compaction's manifest and any later loads."""
        dates = empty_table(self.spark, StructType.fromDDL(_DATES_SCHEMA))
        later_loads = []
        for load in reversed(loads):
            manifest_path = f"{load.path}/{_LIVE_DATES_PATH}"
            if load.kind == _KIND_DATES and glob(self.spark, manifest_path, "_SUCCESS"):
                dates = self.spark.read.schema(_DATES_SCHEMA).parquet(
                    escape_glob(manifest_path)
                )
                break
            later_loads.append(load)
        name_parts = F.split("load", "-")
        columns = [self._folder_date(), name_parts[0].cast("long"), name_parts[1]]
        # Scan the full load separately: it has no date partitions if the table was created empty.
        for is_full in (True, False):
            if load_group := [
                load for load in later_loads if (load.kind == _KIND_FULL) == is_full
            ]:
                dates = dates.union(self._scan(load_group).select(columns).distinct())
        return dates

    def _live_dates(self, loads: list[_Load]) -> DataFrame:
        """Return the rows of `_dates_in` that have not been superseded by a later compaction."""
        dates = self._dates_in(loads)
        compaction_number = when(col("kind") == _KIND_DATES, col("number")).otherwise(0)
        last_compaction = dates.groupBy("date").agg(
            F.max(compaction_number).alias("rewrite")
        )
        return (
            dates.join(last_compaction, "date")
            .filter(col("number") >= col("rewrite"))
            .drop("rewrite")
        )

    def _live(self) -> list[_Load]:
        loads = self._since_last_full()
        compacted_end = max(
            (i + 1 for i, load in enumerate(loads) if load.kind == _KIND_DATES),
            default=0,
        )
        if not compacted_end:
            return loads
        loads_by_number = {load.number: load for load in loads}
        partitions = []
        for date, number, _ in self._live_dates(loads[:compacted_end]).collect():
            load = loads_by_number[number]
            partitions.append(
                load._replace(path=f"{load.path}/{self.split.column}={date}")
            )
        return sorted(partitions) + loads[compacted_end:]

    def _read(self, row_filter: Column, partition_filter: Column) -> DataFrame:
        loads = self._live()
        if full_loads := [load for load in loads if load.kind == _KIND_FULL]:
            snapshot = self._scan(full_loads).filter(partition_filter)
        else:
            snapshot = (
                self.base
                if self.base is not None
                else empty_table(self.spark, self.schema)
            )
        snapshot = snapshot.filter(row_filter).select(self.columns)
        change_loads = loads[len(full_loads) :]
        if not change_loads:
            return snapshot
        n_loads = len({load.number for load in change_loads})
        return self._apply(
            snapshot,
            self._scan(change_loads).filter(partition_filter & row_filter),
            n_loads,
        )

    def _apply(
        self, snapshot: DataFrame, changes: DataFrame, n_loads: int
    ) -> DataFrame:
        return snapshot.unionByName(changes.select(self.columns))

    def _scan(self, loads: list[_Load]) -> DataFrame:
        read_schema = f"{self.schema.toDDL()}, load string, is_removed boolean"
        if self.split:
            read_schema += f", {self.split.column} date"
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*[escape_glob(load.path) for load in loads])

    def _next_folder(self, kind: str, label: str) -> str:
        load_numbers = [
            _Load.at(path).number for path in glob(self.spark, self.path, "load=*")
        ]
        return (
            f"{self.path}/load={max(load_numbers, default=0) + 1:010d}-{kind}-{label}"
        )

    def _write(self, df: DataFrame, kind: str, label: str | None) -> None:
        if label and any(load.label == label for load in self._finished()):
            return
        if self.split:
            df = df.withColumn(self.split.column, self.split.folder_of(self.split.time))
        # Rebalancing coalesces small partitions and splits large ones, giving evenly sized files.
        rebalanced = df.hint("rebalance", *self.partition_by)
        if self.file_order:
            rebalanced = rebalanced.sortWithinPartitions(*self.file_order)
        _write_parquet(
            rebalanced,
            self._next_folder(kind, label or _DEFAULT_LABEL),
            self.partition_by,
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    If the table is partitioned by date, a key's partition timestamp must not change.
    """

    def upsert(
        self, df: DataFrame, label: str | None = None, remove: DataFrame | None = None
    ) -> None:
        """Upsert `df` and delete the keys in `remove`. Keys must be unique across both inputs."""
        changes = df.select(self.columns)
        if remove is not None:
            tombstones = remove.select(*self.columns, lit(True).alias("is_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(changes, _KIND_CHANGE, label)

    def exchange(
        self, old: DataFrame, new: DataFrame, label: str | None = None
    ) -> None:
        """Replace the existing rows `old` with `new`, writing only the differences."""
        changed = anti_join(new, old, self.columns)
        self.upsert(changed, label, remove=anti_join(old, new, self.key))

    def _apply(
        self, snapshot: DataFrame, changes: DataFrame, n_loads: int
    ) -> DataFrame:
        unchanged = anti_join(snapshot, changes, self.key)
        if n_loads > 1:
            changes = latest_per_key(changes, self.key, ["load"])
        return unchanged.unionByName(
            changes.filter(isnull("is_removed")).select(self.columns)
        )
