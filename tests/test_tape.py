"""Trade deduplication keeps partition sizes bounded regardless of input size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from closecall.schemas import TRADES
from closecall.sources.tape import clean_trades
from tests.building import CLOSE, create_df, trade, values


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("closecall.operators.grouping.ROWS_PER_TASK", 400)


@pytest.mark.parametrize("n_trades", [3_000, 12_000])
def test_partition_size_stays_bounded_as_input_grows(spark, n_trades):
    trades_df = create_df(
        spark, TRADES, [trade(n % n_trades, CLOSE) for n in range(n_trades + 100)]
    )
    partition_counts_df = (
        clean_trades(trades_df, "qty").groupBy(spark_partition_id()).count()
    )
    partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == n_trades and max(partition_sizes) < 500


def test_heavily_duplicated_trade_is_deduplicated_before_shuffle(spark, capsys):
    trades_df = create_df(
        spark, TRADES, [*[trade(1, CLOSE)] * 2_000, *[trade(2, CLOSE, qty=7)] * 2]
    )
    cleaned_df = clean_trades(trades_df, "qty")
    cleaned_df.explain()
    assert "Union" in capsys.readouterr().out
    assert values(cleaned_df) == [(1, 1), (2, 7)]
