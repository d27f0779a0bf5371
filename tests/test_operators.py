"""Test operators against brute-force results, using generated rows with a hot key and many ties."""

from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, greatest, lit

from closecall.analytics.forecasts import build_bar_forecasts
from closecall.analytics.trading import markouts, trailing_average_price
from closecall.functions.times import HOUR, MINUTE
from closecall.operators import ordered, reachability
from closecall.operators.asof import as_of_close, as_of_join_within
from closecall.operators.buckets import with_quantile_bucket
from closecall.operators.joins import broadcast_if_small, prepare_for_skewed_join
from closecall.operators.paging import get_page_after, build_page_index
from closecall.operators.ranges import INT64_MAX, INT64_MIN, subtract_from_ranges
from closecall.operators.reachability import find_reachable
from closecall.operators.timeline import SliceConfig
from closecall.plans.prices_sql import TRADE_MARKOUTS, TRAILING_VWAP
from closecall.schemas import CANDLESTICKS, MARKETS, TRADES
from closecall.session import as_written_table
from closecall.sources.inputs import InputTables
from tests.building import CLOSE, bar, before_close, market, create_df, trade, values
from tests.comparing import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("several_partitions")

fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keys = st.sampled_from(["hot", "hot", "hot", "a", "b"])
key_value_rows = st.lists(
    st.tuples(keys, st.integers(-5, 25)), min_size=20, max_size=60
)

EDGE_SCHEMA = "source int, target int"


@fast_settings
@given(key_value_rows)
def test_running_aggregates_span_slice_boundaries(spark, pairs):
    rows = [(key, position, value) for position, (key, value) in enumerate(pairs)]
    df = create_df(spark, "k string, place int, v int", rows)
    value_col = col("v")
    result = ordered.with_running_aggregates(
        ordered.with_even_slices(df, ["k", "place"], max_rows=3),
        ["k"],
        ["place"],
        a=ordered.sum_before(value_col),
        b=ordered.sum_after(value_col),
        c=ordered.max_before(value_col),
        d=ordered.min_after(value_col),
    )
    expected = []
    for key, position, _ in rows:
        preceding = [v for k, v in pairs[:position] if k == key]
        following = [v for k, v in pairs[position + 1 :] if k == key]
        extremes = max(preceding, default=None), min(following, default=None)
        expected.append((position, sum(preceding), sum(following), *extremes))
    assert values(result, "place", *"abcd") == expected


def test_even_slices_split_hot_key(spark):
    df = spark.range(4000).withColumn("k", greatest("id", lit(3600)))
    sliced_df = ordered.with_even_slices(df, ["k", "id"])
    sizes = values(sliced_df.groupBy(ordered.SLICE_COLUMN).count(), "count")
    assert len(sizes) == 4 and max(sizes) < 1400
    capped_df = ordered.with_even_slices(df, ["k", "id"], max_rows=100)
    assert max(values(capped_df.groupBy(ordered.SLICE_COLUMN).count(), "count")) == 100


@fast_settings
@given(key_value_rows)
def test_as_of_close_selects_latest_row_and_breaks_ties_by_highest_id(spark, pairs):
    def get_candidates(ticker, cutoff):
        return [
            (-lead, n)
            for n, (k, lead) in enumerate(pairs)
            if k == ticker and lead >= cutoff
        ]

    markets = [("hot", CLOSE), ("a", CLOSE), ("b", None)]
    close_times = create_df(spark, "ticker string, close_time timestamp", markets)
    rows = [
        (key, before_close(minutes=lead), n - 9, n)
        for n, (key, lead) in enumerate(pairs)
    ]
    observations = create_df(
        spark, "ticker string, at timestamp, id bigint, v int", rows
    )
    expected = [
        (ticker, cutoff, max(get_candidates(ticker, cutoff))[1])
        for ticker in ("a", "hot")
        for cutoff in (0, 1, 7, 20)
        if get_candidates(ticker, cutoff)
    ]
    result = as_of_close(close_times, observations, "at", "id", [20, 0, 7, 1])
    assert values(result, "ticker", "minutes_before", "v") == expected


@fast_settings
@given(key_value_rows, key_value_rows)
def test_as_of_join_within_limits_lookback_to_tolerance(spark, left_pairs, right_pairs):
    def create_timestamped_df(pairs, schema):
        rows = [
            (key, CLOSE + timedelta(minutes=minute), n)
            for n, (key, minute) in enumerate(pairs)
        ]
        return create_df(spark, schema, rows)

    def find_match(key, minute):
        candidates = [
            (t, n)
            for n, (k, t) in enumerate(right_pairs)
            if k == key and 0 <= minute - t <= 3
        ]
        return max(candidates)[1] if candidates else None

    left_df = create_timestamped_df(left_pairs, "ticker string, at timestamp, ask int")
    right_df = create_timestamped_df(
        right_pairs, "ticker string, seen timestamp, offer int"
    )
    result = as_of_join_within(left_df, "at", right_df, "seen", 3 * MINUTE)
    assert values(result, "ask", "offer") == [
        (n, find_match(*pair)) for n, pair in enumerate(left_pairs)
    ]


@fast_settings
@given(st.lists(st.one_of(st.just(7), st.integers(-9, 30)), min_size=15, max_size=50))
def test_quantile_buckets_assign_ties_to_same_bucket(spark, numbers):
    df = create_df(spark, "v bigint", [(n,) for n in [None, *numbers]])
    expected = [
        (n, 1 + 4 * sum(m < n for m in numbers) // len(numbers))
        for n in sorted(numbers)
    ]
    assert values(with_quantile_bucket(df, "v", 4, "bucket")) == [
        (None, None),
        *expected,
    ]


@fast_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 15), st.integers(0, 15)), min_size=10, max_size=25
    )
)
def test_reachability_handles_branches_and_cycles(spark, edges):
    expected = {(start, start) for start in range(3)}
    for _ in edges:
        expected |= {
            (start, dst)
            for start, node in expected
            for src, dst in edges
            if src == node
        }
    start_nodes = create_df(spark, EDGE_SCHEMA, [(start, start) for start in range(3)])
    assert values(
        find_reachable(create_df(spark, EDGE_SCHEMA, edges), start_nodes)
    ) == sorted(expected)


@pytest.fixture
def pass_sizes(monkeypatch) -> list[int]:
    """Record the number of rows written by each iteration of `find_reachable`."""
    row_counts = []

    def write_and_count(df):
        df = as_written_table(df)
        row_counts.append(df.count())
        return df

    monkeypatch.setattr(reachability, "as_written_table", write_and_count)
    return row_counts


@pytest.mark.parametrize(("fork", "most_passes"), [([], 14), ([(1500, 0)], 26)])
def test_reachability_traverses_long_chain_in_few_iterations(
    spark, pass_sizes, fork, most_passes
):
    chain = create_df(
        spark, EDGE_SCHEMA, [(n, n + 1) for n in range(5000) if n != 4000] + fork
    )
    assert values(
        find_reachable(chain, create_df(spark, EDGE_SCHEMA, [(0, 0)])), "target"
    ) == list(range(4001))
    assert len(pass_sizes) <= most_passes


def test_reachability_row_count_stays_linear_with_hub_node(spark, pass_sizes):
    edges = [(n, 0) for n in range(1, 1001)] + [(0, -n) for n in range(1, 1001)]
    assert (
        find_reachable(
            create_df(spark, EDGE_SCHEMA, edges),
            create_df(spark, EDGE_SCHEMA, [(1, 1)]),
        ).count()
        == 1002
    )
    assert max(pass_sizes) <= len(edges)


def test_subtract_from_ranges_handles_int64_bounds(spark):
    full_range = create_df(
        spark, "k int, first bigint, last bigint", [(1, INT64_MIN, INT64_MAX)]
    )
    numbers = create_df(
        spark, "k int, n bigint", [(1, n) for n in (INT64_MIN, 0, 0, 1, INT64_MAX)]
    )
    remaining = subtract_from_ranges(full_range, numbers, ["k"], "n")
    assert values(remaining, "first", "last") == [
        (INT64_MIN + 1, -1),
        (2, INT64_MAX - 1),
    ]


@pytest.mark.parametrize("n_rows", [12, 13])
def test_page_index_cursors_cover_all_rows(spark, n_rows):
    rows = [(CLOSE + timedelta(seconds=n // 5), -n) for n in range(n_rows)]
    df = create_df(spark, "ts timestamp, id int", rows)
    sort_cols = ["ts", "id"]
    fetched, cursor = [], None
    for _, size, first_ts, first_id, *next_cursor in values(
        build_page_index(df, sort_cols, page_size=4)
    ):
        page = values(get_page_after(df, sort_cols, cursor, limit=4))
        assert (len(page), page[0]) == (size, (first_ts, first_id))
        fetched, cursor = fetched + page, next_cursor
    assert (fetched, cursor) == (sorted(rows), [None, None])


@pytest.mark.parametrize(
    "slicing", [SliceConfig(20 * MINUTE, 5), SliceConfig(3 * HOUR, 1)]
)
@pytest.mark.parametrize(
    ("measure", "sql"),
    [(markouts, TRADE_MARKOUTS), (trailing_average_price, TRAILING_VWAP)],
    ids=["markouts", "average"],
)
def test_splitting_oversized_slices_preserves_results(
    spark, odd_tables, measure, sql, slicing
):
    result = measure(InputTables(spark, odd_tables).trades, slicing=slicing)
    assert_tables_equal(result, run_sql(odd_tables, sql))


def test_trades_with_same_timestamp_are_split_and_fully_aggregated(spark, capsys):
    trades = create_df(spark, TRADES, [trade(n, CLOSE) for n in range(3000)])
    averages = trailing_average_price(trades, slicing=SliceConfig(max_rows=1000))
    assert set(values(averages, "n_trades", "vwap")) == {(3000, 50.0)}
    assert "_carried" in get_executed_plan(averages, capsys)


def get_executed_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def large_tables(configure):
    """Disable automatic broadcast joins and lower the AQE size thresholds to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1kb")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1kb")


@pytest.mark.usefixtures("large_tables")
def test_as_of_join_splits_skewed_partition(spark, capsys):
    markets = create_df(spark, MARKETS, [market("HOT"), market("COLD")])
    bars = [bar("HOT", 1, before_close(minutes=n), 50) for n in range(5000)]
    forecasts = build_bar_forecasts(markets, create_df(spark, CANDLESTICKS, bars))
    assert "skew=true" in get_executed_plan(forecasts, capsys)


@pytest.mark.usefixtures("large_tables")
def test_join_with_aggregate_splits_skewed_partition(spark, capsys):
    df = spark.range(20_000).withColumn("k", greatest("id", lit(19_990)))
    counts_df = prepare_for_skewed_join(df.groupBy("k").count())
    assert "skew=true" in get_executed_plan(df.join(counts_df, "k"), capsys)


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, capsys, limit, is_broadcast):
    joined_df = spark.range(99).join(
        broadcast_if_small(spark.range(10), 10, limit), "id"
    )
    assert ("Broadcast" in get_executed_plan(joined_df, capsys)) == is_broadcast
