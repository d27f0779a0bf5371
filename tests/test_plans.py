"""Test each plan against its reference SQL and check the structure of the physical plans."""

import re

import pytest

from closecall.plans import named_plans
from tests.comparing import assert_tables_equal, run_sql, load_sql_statements

PLANS = named_plans()
SQL_STATEMENTS = load_sql_statements()


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql_on_sample_tables(spark, sample_tables, capsys, name):
    result = PLANS[name](spark, sample_tables)
    slow_operators = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
    assert not re.search(slow_operators, get_physical_plan(result, capsys))
    assert_tables_equal(result, run_sql(sample_tables, SQL_STATEMENTS[name]))


@pytest.mark.exhaustive
@pytest.mark.usefixtures("several_partitions")
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_plan_matches_sql_on_edge_case_tables(spark, odd_tables, name):
    expected = run_sql(odd_tables, SQL_STATEMENTS[name])
    assert expected.num_rows > 0
    assert_tables_equal(PLANS[name](spark, odd_tables), expected)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", PLANS)
def test_plan_accepts_empty_tables(spark, empty_tables, name):
    result = PLANS[name](spark, empty_tables)
    if name in SQL_STATEMENTS:
        assert_tables_equal(result, run_sql(empty_tables, SQL_STATEMENTS[name]))
    else:
        assert result.collect() == []


@pytest.mark.parametrize(
    "name", ["sync_and_score", "trade_ingest", "stream_trade_candles"]
)
def test_job_matches_sql_when_all_cached_blocks_are_lost(
    spark, odd_tables, monkeypatch, name
):
    """Disable caching so each step is recomputed from lineage after the job's earlier writes."""
    monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    assert_tables_equal(
        PLANS[name](spark, odd_tables), run_sql(odd_tables, SQL_STATEMENTS[name])
    )


def test_report_scans_four_bar_columns_once_without_a_window(
    spark, sample_tables, capsys
):
    plan = get_physical_plan(PLANS["brier_by_horizon"](spark, sample_tables), capsys)
    assert plan.count("candlesticks.parquet") == 1
    assert (
        "<ticker:string,period_interval:int,end_period_ts:timestamp,price_close:int>"
        in plan
    )
    assert not re.search("Window|SortAggregate", plan)


@pytest.mark.parametrize(
    "name", ["build_candles", "brier_from_trades", "resample_candles"]
)
def test_first_and_last_prices_avoid_sort_aggregate(spark, sample_tables, capsys, name):
    assert "SortAggregate" not in get_physical_plan(
        PLANS[name](spark, sample_tables), capsys
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("list_trades", "EqualTo(ticker,"),
        ("list_trades", "GreaterThanOrEqual(ts,"),
        ("candle_range_with_carry_in", "EqualTo(period_interval,60)"),
        ("brier_hourly_curve", "EqualTo(period_interval,60)"),
        (
            "brier_within_period",
            "In(period_interval, [1,1440,60]), IsNotNull(price_close)",
        ),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_tables, capsys, name, pushed):
    assert pushed in get_physical_plan(PLANS[name](spark, sample_tables), capsys)


@pytest.mark.parametrize(
    "name",
    [
        *[
            "missed_settlements",
            "candle_conflicts",
            "time_weighted_spread",
            "backfill_progress",
        ],
        *["market_page_scan", "candle_page_scan", "landed_market_search"],
    ],
)
def test_json_is_parsed_once(spark, sample_tables, capsys, monkeypatch, name):
    """Count `from_json` calls across the final plan and the plans of intermediate checkpoints."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    assert (
        get_physical_plan(PLANS[name](spark, sample_tables), capsys).count("from_json(")
        == 1
    )


def test_price_convergence_scans_trades_once(spark, sample_tables, capsys):
    result = PLANS["price_convergence_time"](spark, sample_tables)
    result.collect()
    result.explain()
    final_plan, _ = capsys.readouterr().out.split("Initial Plan", 1)
    assert final_plan.count("FileScan parquet [trade_id") == 1


def test_biggest_upsets_applies_limit_before_shuffle(spark, sample_tables, capsys):
    plan = get_physical_plan(PLANS["biggest_upsets"](spark, sample_tables), capsys)
    assert "row_number(), 10, Partial" in plan
