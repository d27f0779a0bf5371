"""Test timestamp, JSON and API page parsing, input table loading, and the shared work directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from closecall.functions import times
from closecall.functions.times import HOUR, utc
from closecall.schemas import (
    CANDLE_PAGES,
    MARKET_EVENTS,
    MARKET_PAGES,
    MARKET_SERIES,
    TICKER_FEED,
    TRADES,
)
from closecall.session import new_work_dir, get_shared_dir, apply_runtime_settings
from closecall.sources.feed import decode_frames
from closecall.sources.inputs import InputTables
from closecall.sources.json_text import with_json_object
from closecall.sources.pages import decode_candle_pages, explode_page_elements
from tests.building import (
    CLOSE,
    to_json,
    make_candle_page,
    make_raw_bar,
    make_market_page,
    create_df,
    trade,
    values,
)


def test_parses_only_complete_iso_timestamps(spark):
    expected = {
        "2025-03-09T05:30:00Z": utc("2025-03-09T05:30"),
        "2025-03-09T05:30:00.25+05:45": utc("2025-03-08T23:45:00.25"),
        "2025-03-09 02:30:00": utc("2025-03-09T02:30"),
        "2025-03-09T02:30-01:00": utc("2025-03-09T03:30"),
        "2025-03-09T02:30": utc("2025-03-09T02:30"),
        "0001-01-01T00:00:00Z": utc("0001-01-01"),
        "2025-02-30T00:00:00Z": None,
        "2025-03-09T05:30:00Z\n": None,
        "2025": None,
        "12:30": None,
        "": None,
        None: None,
    }
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(values(df.withColumn("at", times.parse_iso_timestamp("text")))) == expected
    )


def test_period_boundaries_align_before_and_at_epoch(spark):
    df = create_df(
        spark, "at timestamp", [(utc("1969-12-31T22:59:59.5"),), (utc("1970-01-01"),)]
    )
    boundary_cols = [
        func("at", HOUR)
        for func in (times.period_start, times.next_edge, times.period_end)
    ]
    rows = values(df.select(times.utc_date("at"), *boundary_cols))
    assert [
        (date.day, *[boundary.hour for boundary in boundaries])
        for date, *boundaries in rows
    ] == [
        (31, 22, 23, 23),
        (1, 0, 0, 1),
    ]


def test_json_parsing_requires_exactly_one_complete_object(spark):
    # The malformed inputs are synthetic.
    invalid = [
        "",
        "null",
        "7",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1,}',
    ]
    nonstandard = [
        "{'a':1}",
        '{"a":1}{"a":2}',
        '{"a":1,"b":NaN}',
        '{"a":1,"b":{"c":tru}}',
        None,
    ]
    valid = {
        ' {"b":[{}],"a":1}\n': {"a": 1},
        "{}": {"a": None},
        '{"a":"x"}': {"a": None},
    }
    trailing_content = [
        '{"a":1},"b":2',
        '{"a":1},"whole":true} x',
        '{"a":1},{"a":2}',
        '{"a":1}],"b":[2',
        '{"a":1},{"_seal":0}]} x',
        '{"a":1}],"items":[{},{"a":2}',
    ]
    expected = dict.fromkeys(invalid + nonstandard + trailing_content) | valid
    df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(values(with_json_object(df, "text", "a int", "content"))) == expected


@pytest.mark.parametrize(
    ("spec", "array", "element"),
    [
        (TRADES, "trades", trade(1, CLOSE)),
        (MARKET_EVENTS, "events", {"event_ticker": "E", "milestones": ["listed"]}),
        (MARKET_SERIES, "series", {"series_ticker": "S", "tags": ["league"]}),
    ],
)
def test_pages_from_any_endpoint_explode_into_typed_rows(spark, spec, array, element):
    pages = create_df(
        spark,
        MARKET_PAGES,
        [make_market_page(1, [], body=to_json({array: [element, {}]}))],
    )
    result = explode_page_elements(pages, array, spec)
    assert values(result, "element_no", "problem") == [
        (1, None),
        (2, "missing_required"),
    ]
    assert values(result.filter("problem IS NULL"), *element) == [
        tuple(element.values())
    ]


def test_decoding_tolerates_out_of_range_epoch_timestamp(spark):
    frames = create_df(
        spark, TICKER_FEED, [(1, 1, CLOSE, to_json({"msg": {"ts": 2**62}}))]
    )
    assert values(decode_frames(frames), "is_readable", "event_time") == [(True, None)]
    page = make_candle_page(1, 1, {"A": [make_raw_bar(CLOSE, 50, end_period_ts=2**62)]})
    decoded_df = decode_candle_pages(create_df(spark, CANDLE_PAGES, [page]))
    assert values(decoded_df, "problem") == ["incomplete_entry"]


def test_reads_json_lines_tables(spark, tmp_path):
    (tmp_path / "trades.json").write_text(to_json(trade(1, CLOSE)) + "\n")
    assert values(InputTables(spark, tmp_path, "json").trades, "trade_id", "ts") == [
        (1, CLOSE)
    ]


def test_missing_input_table_raises_error(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        InputTables(spark, tmp_path).read(TRADES)


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = new_work_dir(spark, "run")
    second = new_work_dir(spark, "run")
    assert first != second and first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_runtime_settings_preserve_user_overrides(spark, configure):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    configure(config_key, "false")
    assert apply_runtime_settings(spark).conf.get(config_key) == "false"
