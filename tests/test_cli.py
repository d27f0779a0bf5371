"""Tests for the command-line interface."""

import pytest

from closecall.cli import main
from closecall.jobs.commands import run_command
from closecall.plans import named_plans
from closecall.plans.sync_sql import SYNC_AND_SCORE
from closecall.schemas import MARKETS, TRADES
from closecall.sources.inputs import InputTables
from closecall.sources.store import Store
from tests.building import NOW, append_input_file, market, create_df, trade, values
from tests.comparing import assert_tables_equal, run_sql


@pytest.mark.parametrize("argv", [[], ["sync-everything"]])
def test_missing_or_unknown_command_prints_usage(argv, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(argv)
    assert exc_info.value.code == 2
    assert "sync-markets" in capsys.readouterr().err


def test_run_command_error_lists_valid_commands(spark, tmp_path):
    with pytest.raises(ValueError, match="brier-score"):
        run_command(None, Store(spark, tmp_path), None, NOW)


def test_sequential_commands_share_state_only_through_store(
    spark, odd_tables, tmp_path, capsys
):
    def run_cli(*args):
        main([*map(str, args), "--store", str(tmp_path / "store")], spark)

    input_args = ["--base", odd_tables, "--landing", odd_tables]
    run_cli("sync-markets", *input_args, "--now", NOW)
    run_cli("sync-candles", *input_args, "--now", NOW)
    run_cli("categorise", *input_args)
    run_cli("compact", "--base", odd_tables)
    run_cli("brier-score", "--output", tmp_path / "report")
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "report")),
        run_sql(odd_tables, SYNC_AND_SCORE),
    )

    run_cli(
        "brier-score",
        "--by",
        "category",
        "--categories",
        "Sports",
        "--matching",
        "filter_first",
    )
    stdout = capsys.readouterr().out
    assert (
        "finalized" in stdout and "no longer needed" in stdout and "|Sports" in stdout
    )


def test_lists_and_runs_named_queries(spark, sample_tables, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        named_plans()
    )
    main(["query", "market_status_counts", "--data", sample_tables], spark)
    assert "|finalized" in capsys.readouterr().out


def test_stream_runs_with_compaction_and_show_outputs_result(spark, tmp_path):
    for trade_id in (1, 2, 1):
        append_input_file(tmp_path, TRADES, [trade(trade_id, NOW)])
    path_args = ["--store", str(tmp_path / "store"), "--landing", str(tmp_path)]
    main(
        [
            "stream",
            "minute_bars",
            *path_args,
            "--files-per-batch=1",
            "--compact-every=2",
        ],
        spark,
    )
    main(["show", "minute_bars", *path_args, "--output", str(tmp_path / "bars")], spark)
    assert values(spark.read.parquet(str(tmp_path / "bars")), "n_trades") == [2]
    assert list(tmp_path.glob("store/minute_bars/bars/load=*-dates-*/week=*"))


def test_store_created_from_base_raises_when_base_is_missing(
    spark, odd_tables, tmp_path
):
    store = Store(spark, tmp_path, base=InputTables(spark, odd_tables))
    store.markets.upsert(create_df(spark, MARKETS, [market("A")]))
    with pytest.raises(ValueError, match="continues from a base"):
        main(["compact", "--store", str(tmp_path)], spark)
