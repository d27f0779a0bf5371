"""Tests for table write visibility, upserts, idempotent replays, partition pruning and compaction."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from closecall.functions.times import DAY
from closecall.sources.files import glob
from closecall.sources.tables import DatePartitioning, KeyedTable, Table
from tests.building import NOW, list_files, create_df, values

KEY_VALUE_SCHEMA = "k string, v int"
TIMESTAMPED_SCHEMA = "k int, at timestamp"


@pytest.fixture
def rows(spark):
    return lambda **pairs: create_df(spark, KEY_VALUE_SCHEMA, pairs.items())


@pytest.fixture
def keyed(spark, tmp_path, rows):
    return KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["k"], base=rows(a=1, b=2))


def test_create_preserves_rows_of_existing_table(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "log", KEY_VALUE_SCHEMA)
    assert not table.exists()
    table.create()
    assert table.exists()
    assert table.read().dtypes == [("k", "string"), ("v", "int")]
    table.append(rows(a=1))
    table.create()
    assert values(table.read()) == [("a", 1)]


def test_upsert_overwrites_previous_values_even_with_null(keyed, rows):
    keyed.upsert(rows(b=20, c=30))
    snapshot_df = keyed.read()
    keyed.upsert(rows(c=None), remove=rows(a=1))
    assert values(keyed.read()) == [("b", 20), ("c", None)]
    assert values(snapshot_df) == [("a", 1), ("b", 20), ("c", 30)]
    keyed.upsert(rows(a=5))
    assert values(keyed.read()) == [("a", 5), ("b", 20), ("c", None)]


def test_labelled_write_is_idempotent_even_after_compaction(spark, tmp_path, rows):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.append(rows(a=1), label="batch-1")
    table.append(rows(a=1), label="batch-1")
    table.compact()
    table.append(rows(a=1), label="batch-1")
    table.append(rows(b=2), label="batch-2")
    assert values(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_is_not_visible_and_can_be_retried(keyed, rows, tmp_path):
    with pytest.raises(PySparkException):
        keyed.upsert(
            rows(a=9).withColumn("v", raise_error("lost").cast("int")), label="batch-1"
        )
    rows(a=9).write.parquet(str(tmp_path / "load=0000000007-change-batch-1"))
    (tmp_path / "load=0000000007-change-batch-1" / "_SUCCESS").unlink()
    assert values(keyed.read()) == [("a", 1), ("b", 2)]
    keyed.upsert(rows(a=3), label="batch-1")
    assert values(keyed.read()) == [("a", 3), ("b", 2)]


def test_compaction_materializes_base_rows_and_deletes_no_files(
    spark, keyed, rows, tmp_path
):
    keyed.upsert(rows(c=3), remove=rows(a=1))
    files_before = list_files(tmp_path)
    keyed.compact()
    assert files_before < list_files(tmp_path)
    assert values(KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["k"]).read()) == [
        ("b", 2),
        ("c", 3),
    ]
    assert [folder.rpartition("=")[2] for folder in keyed.unused_folders()] == [
        "0000000001-change-job"
    ]


def test_compact_changes_rewrites_only_modified_partitions(spark, tmp_path):
    def make_weekly_df(*pairs: tuple[int, int]):
        return create_df(
            spark,
            TIMESTAMPED_SCHEMA,
            [(key, NOW + timedelta(weeks=week)) for key, week in pairs],
        )

    def compact_and_count_rewritten_partitions() -> int:
        files_before = list_files(tmp_path)
        table.compact_changes()
        return len(
            {
                path.parent
                for path in list_files(tmp_path) - files_before
                if "week=" in str(path)
            }
        )

    table = KeyedTable(
        spark, tmp_path, TIMESTAMPED_SCHEMA, ["k"], split=DatePartitioning("at")
    )
    table.replace(make_weekly_df((1, 0), (2, 1), (3, 2)))
    table.upsert(make_weekly_df((4, 1), (5, 3)), remove=make_weekly_df((2, 1), (3, 2)))
    assert compact_and_count_rewritten_partitions() == 1
    assert values(table.read(), "k") == [1, 4, 5]
    assert compact_and_count_rewritten_partitions() == 0

    table.upsert(make_weekly_df((6, 1)))
    assert compact_and_count_rewritten_partitions() == 1
    assert values(table.read(), "k") == [1, 4, 5, 6]
    assert values(table.read_near(make_weekly_df((0, 1))), "k") == [4, 6]
    active_dirs = {
        path.partition("/week=")[0].rpartition("/")[2]
        for path in table.read().inputFiles()
    }
    unused_dirs = {folder.rpartition("/")[2] for folder in table.unused_folders()}
    assert len(active_dirs) == 3 and unused_dirs and active_dirs.isdisjoint(unused_dirs)


def test_active_partitions_are_resolved_without_listing_even_after_failure(
    spark, tmp_path, monkeypatch
):
    def glob_asserting_no_partitions(*args):
        paths = glob(*args)
        assert not any("/week=" in path for path in paths)
        return paths

    monkeypatch.setattr("closecall.sources.tables.glob", glob_asserting_no_partitions)
    next_week = NOW + timedelta(weeks=1)
    table = Table(
        spark, tmp_path / "run [1]", TIMESTAMPED_SCHEMA, split=DatePartitioning("at")
    )
    table.create()
    table.append(
        create_df(spark, TIMESTAMPED_SCHEMA, [(1, NOW), (2, next_week), (3, None)])
    )
    for row in [(4, NOW), (5, None)]:
        table.append(create_df(spark, TIMESTAMPED_SCHEMA, [row]))
        table.compact_changes()
    table.append(create_df(spark, TIMESTAMPED_SCHEMA, [(6, NOW)]))
    assert values(table.read(), "k") == [1, 2, 3, 4, 5, 6]

    older_manifest, newer_manifest = sorted(tmp_path.glob("*/load=*/_live/dates"))
    assert sorted(pq.read_table(newer_manifest)["number"].to_pylist()) == [2, 4, 6]
    for manifest in (newer_manifest, older_manifest):
        (manifest / "_SUCCESS").unlink()
        assert values(table.read(), "k") == [1, 2, 3, 4, 5, 6]


def test_exchange_writes_only_changed_rows(spark, keyed, rows, tmp_path):
    keyed.exchange(old=rows(a=1, b=2), new=rows(b=2, c=3))
    assert values(keyed.read()) == [("b", 2), ("c", 3)]
    assert values(spark.read.parquet(str(tmp_path)), "k") == ["a", "c"]


def test_time_range_reads_prune_partitions(spark, tmp_path):
    def make_daily_df(*day_offsets: int):
        return create_df(
            spark,
            TIMESTAMPED_SCHEMA,
            [(n, NOW + timedelta(days=n)) for n in day_offsets],
        )

    table = Table(
        spark,
        tmp_path,
        TIMESTAMPED_SCHEMA,
        ["k"],
        split=DatePartitioning("at", days=2, column="since"),
    )
    table.append(make_daily_df(*range(20)))
    assert values(table.read_since(NOW + timedelta(days=17)), "k") == [17, 18, 19]
    # Day 14 is included because it shares a partition with day 15.
    assert values(table.read_near(make_daily_df(2, 16), margin=DAY), "k") == [
        1,
        2,
        3,
        14,
        15,
        16,
        17,
    ]
    assert values(table.read_near(make_daily_df()), "k") == []
    assert values(table.absent(make_daily_df(0, 19, 20)), "k") == [20]


def test_timestamps_get_parquet_statistics_without_changing_session_config(
    spark, tmp_path
):
    Table(spark, tmp_path, TIMESTAMPED_SCHEMA).append(
        create_df(spark, TIMESTAMPED_SCHEMA, [(1, NOW)])
    )
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(1).statistics.min == NOW
    assert spark.conf.get("spark.sql.parquet.outputTimestampType", None) is None


def test_table_path_supports_spaces_and_glob_characters(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "run [1] {a}", KEY_VALUE_SCHEMA)
    table.append(rows(a=1))
    table.append(rows(b=2))
    assert values(table.read()) == [("a", 1), ("b", 2)]
