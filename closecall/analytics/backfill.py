"""Bar backfill: find pending markets, plan their requests, and track progress and coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_prepend,
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zip_with,
)

from closecall.functions.conditions import all_of
from closecall.functions.literals import explode_values, map_lookup
from closecall.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    floor_div,
    period_index,
    add_micros,
    time_id_sort_key,
)
from closecall.horizons import LOOKBACK_MINUTES, PERIODS
from closecall.operators.ordered import (
    SLICE_COLUMN,
    sum_before,
    with_global_rank,
    with_running_aggregates,
)
from closecall.session import cut_lineage
from closecall.sources.page_index import summarise_candle_pages
from closecall.sources.pages import explode_requested_tickers

# Markets per batch, and the exchange's per-request limits on tickers and bars.
BATCH_SIZE = 26
MAX_TICKERS_PER_REQUEST = 100
MAX_BARS_PER_RESPONSE = 10_000

_BATCHES_PER_BUCKET = 1_000_000


def get_unsynced_markets(markets: DataFrame) -> DataFrame:
    """Return finalized markets whose bars have not been fetched."""
    return markets.filter((col("status") == "finalized") & isnull("candles_synced_at"))


def get_pending_markets(markets: DataFrame) -> DataFrame:
    """Return unsynced markets that have a close time, which is required to request bars."""
    return get_unsynced_markets(markets).filter(isnotnull("close_time"))


def fully_answered(requests: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the tickers that appear in `requests` for every bar period, with `aggregates`."""
    has_all_periods = all_of(*[bool_or(col("period_interval") == p) for p in PERIODS])
    per_ticker = requests.groupBy("ticker").agg(
        has_all_periods.alias("is_complete"), *aggregates
    )
    return per_ticker.filter("is_complete").drop("is_complete")


def get_fetched_tickers(page_summaries: DataFrame) -> DataFrame:
    """Return the tickers with a valid response for every period, with their landed `n_bars`."""
    request_sql = "struct(ticker AS ticker, period_interval, 0 AS n_bars)"
    entry_sql = "struct(entry.ticker AS ticker, int(NULL) AS period_interval, entry.n_bars AS n_bars)"
    arrays_sql = f"transform(answered, ticker -> {request_sql}), transform(entries, entry -> {entry_sql})"
    records = flatten(array_compact(expr(f"array({arrays_sql})")))
    return fully_answered(
        page_summaries.select(inline(records)), F.sum("n_bars").alias("n_bars")
    )


def get_ready_markets(markets: DataFrame, page_summaries: DataFrame) -> DataFrame:
    """Return pending markets with a valid, possibly empty, response for every period.

    Adds an `n_bars` column.
    """
    return get_pending_markets(markets).join(
        get_fetched_tickers(page_summaries), "ticker"
    )


def assign_batches(markets: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rank markets by close time, newest first, and assign them to batches.

    Returns `ticker`, `close_time`, `work_rank`, `n_ranked` and `batch_no`. Markets in a batch have
    similar close times, which keeps the time range of their request short. Markets without a
    close time rank last and get a null `batch_no`.
    """
    sort_order = [desc_nulls_last("close_time"), asc("ticker")]
    ranked = with_global_rank(
        markets.select("ticker", "close_time"), sort_order, "work_rank"
    )
    batch_no = floor_div(col("work_rank") - 1, batch_size) + 1
    return ranked.withColumn("batch_no", when(isnotnull("close_time"), batch_no))


def _lookback_duration(lookback_minutes: Mapping[int, int]) -> Column:
    """Return the lookback duration for the row's `period_interval`, or null if it is unmapped."""
    return map_lookup(lookback_minutes, "period_interval", "bigint") * MINUTE


def _build_requests(
    market_periods: DataFrame,
    group_cols: Sequence[str],
    lookback_minutes: Mapping[int, int],
) -> DataFrame:
    """Build one request per group and `period_interval`, covering every market's lookback."""
    sorted_markets = sort_array(collect_list(struct("work_rank", "ticker")))
    requests = market_periods.groupBy(*group_cols, "period_interval").agg(
        count("*").cast("int").alias("n_markets"),
        array_join(sorted_markets["ticker"], ",").alias("market_tickers"),
        unix_seconds(
            F.min(add_micros("close_time", -_lookback_duration(lookback_minutes)))
        ).alias("start_ts"),
        unix_seconds(F.max("close_time")).alias("end_ts"),
    )
    period_secs = col("period_interval") * 60
    n_boundaries = floor_div(col("end_ts"), period_secs) - floor_div(
        col("start_ts") - 1, period_secs
    )
    return requests.withColumn("max_bars", col("n_markets") * n_boundaries)


def plan_requests(
    markets: DataFrame,
    batch_size: int = BATCH_SIZE,
    lookback_minutes: Mapping[int, int] = LOOKBACK_MINUTES,
) -> DataFrame:
    """Plan one request per batch of pending markets and period.

    `over_limit` flags requests whose response may exceed the exchange's bar limit.
    """
    batched = assign_batches(get_pending_markets(markets), batch_size)
    market_periods = batched.withColumn(
        "period_interval", explode_values(lookback_minutes, "int")
    )
    requests = _build_requests(market_periods, ["batch_no"], lookback_minutes)
    return requests.withColumn("over_limit", col("max_bars") > MAX_BARS_PER_RESPONSE)


def plan_bounded_requests(
    markets: DataFrame, lookback_minutes: Mapping[int, int] = LOOKBACK_MINUTES
) -> DataFrame:
    """Plan requests for all pending markets, guaranteed to stay within the exchange's limits.

    A fixed-size batch can exceed the limits when its close times are far apart. Here markets share
    a request only if they close in the same lookback-sized time bucket, so each request spans at
    most two lookbacks.
    """
    markets_per_request = {
        period: min(
            MAX_TICKERS_PER_REQUEST,
            MAX_BARS_PER_RESPONSE // (2 * lookback // period + 1),
        )
        for period, lookback in lookback_minutes.items()
    }
    if not all(markets_per_request.values()):
        raise ValueError(
            f"a look-back may span at most {MAX_BARS_PER_RESPONSE // 2 - 1} periods"
        )
    batch_size = map_lookup(markets_per_request, "period_interval", "int")
    group_keys = {
        "stretch": period_index("close_time", _lookback_duration(lookback_minutes)),
        "part": floor_div(col("work_rank") - 1, batch_size),
    }
    ranked = assign_batches(get_pending_markets(markets))
    market_periods = ranked.withColumn(
        "period_interval", explode_values(lookback_minutes, "int")
    )
    return _build_requests(
        market_periods.withColumns(group_keys), list(group_keys), lookback_minutes
    ).drop(*group_keys)


def match_bars_to_requests(
    bars: DataFrame, requests: DataFrame, request_id_col: str
) -> DataFrame:
    """Join bars to requests on ticker, period and time range, adding `request_id_col`."""
    request_ranges = requests.select(
        request_id_col,
        explode_requested_tickers(),
        "period_interval",
        timestamp_seconds("start_ts").alias("earliest"),
        timestamp_seconds("end_ts").alias("latest"),
    )
    return (
        bars.join(request_ranges, ["ticker", "period_interval"])
        .filter(col("end_period_ts").between(col("earliest"), col("latest")))
        .select(request_id_col, *bars.columns)
    )


def find_unanswered_requests(markets: DataFrame, decoded_pages: DataFrame) -> DataFrame:
    """Return each pending market and period with no valid response, with attempt statistics."""
    attempts = (
        decoded_pages.select("*", explode_requested_tickers())
        .groupBy("ticker", "period_interval")
        .agg(
            count("*").alias("n_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            max_by("problem", time_id_sort_key("fetched_at", "page_id")).alias(
                "last_problem"
            ),
            bool_or(isnull("problem")).alias("is_answered"),
        )
    )
    return (
        get_pending_markets(markets)
        .select("ticker", explode_values(PERIODS, "int").alias("period_interval"))
        .join(attempts, ["ticker", "period_interval"], "left")
        .filter("is_answered IS NOT TRUE")
        .drop("is_answered")
        .fillna(0, ["n_attempts"])
    )


def summarize_backfill_progress(
    markets: DataFrame, decoded_pages: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count ready markets and fetched bars per batch of pending markets, with running totals."""
    fetched_tickers = get_fetched_tickers(summarise_candle_pages(decoded_pages))
    batches = (
        assign_batches(get_pending_markets(markets), batch_size)
        .join(fetched_tickers, "ticker", "left")
        .groupBy("batch_no")
        .agg(
            count("*").alias("n_markets"),
            count("n_bars").alias("n_synced"),
            coalesce(F.sum("n_bars"), lit(0)).alias("n_candles"),
            F.max("n_ranked").alias("n_pending"),
        )
    )
    running_totals = with_running_aggregates(
        cut_lineage(batches).withColumn(
            SLICE_COLUMN, floor_div(col("batch_no"), _BATCHES_PER_BUCKET)
        ),
        key=[],
        order=["batch_no"],
        synced_before=sum_before(col("n_synced")),
        candles_before=sum_before(col("n_candles")),
    )
    total_synced = col("synced_before") + col("n_synced")
    return running_totals.select(
        "batch_no",
        "n_markets",
        "n_synced",
        "n_candles",
        total_synced.alias("total_synced"),
        (col("candles_before") + col("n_candles")).alias("total_candles"),
        (col("n_pending") - total_synced).alias("n_remaining"),
    )


def trim_to_lookback(
    candles: DataFrame,
    markets: DataFrame,
    lookback_minutes: Mapping[int, int] = LOOKBACK_MINUTES,
) -> DataFrame:
    """Keep the bars that end within their market's lookback window, adding its `close_time`."""
    time_to_close = elapsed_micros("end_period_ts", "close_time")
    # Taking `ticker` from markets stops Spark from pushing a later anti-join below this filter.
    return (
        markets.select("ticker", "close_time")
        .join(
            candles.filter(col("period_interval").isin(list(lookback_minutes))),
            "ticker",
        )
        .filter(time_to_close.between(0, _lookback_duration(lookback_minutes)))
        .select(*candles.columns, "close_time")
    )


def compute_bar_coverage(
    markets: DataFrame,
    candles: DataFrame,
    lookback_minutes: Mapping[int, int] = LOOKBACK_MINUTES,
) -> DataFrame:
    """Count bars inside and outside the lookback window per synced market and period.

    Also reports the longest gap between priced bars. Only bars inside the window are collected
    into an array, which bounds it to about 150 periods regardless of the market's history.
    """
    synced = markets.filter(isnotnull("candles_synced_at") & isnotnull("close_time"))
    lookback = _lookback_duration(lookback_minutes)
    time_to_close = elapsed_micros("end_period_ts", "close_time")
    in_lookback = time_to_close.between(0, lookback)
    bar_stats = (
        candles.filter(col("period_interval").isin(list(lookback_minutes)))
        .join(synced.select("ticker", "close_time"), "ticker")
        .select(
            "ticker",
            "period_interval",
            in_lookback.alias("is_inside"),
            when(in_lookback & isnotnull("price_close"), time_to_close).alias(
                "priced_lead"
            ),
        )
        .groupBy("ticker", "period_interval")
        .agg(
            count_if("is_inside").alias("n_bars"),
            count_if(~col("is_inside")).alias("n_outside"),
            collect_list("priced_lead").alias("priced"),
        )
    )
    priced_offsets = col("priced")
    gaps = zip_with(
        array_append(priced_offsets, lookback),
        array_prepend(priced_offsets, lit(0).cast("long")),
        lambda offset, prev_offset: offset - prev_offset,
    )
    return (
        synced.select(
            "ticker", explode_values(lookback_minutes, "int").alias("period_interval")
        )
        .join(bar_stats, ["ticker", "period_interval"], "left")
        .fillna(0, ["n_bars", "n_outside"])
        .withColumn("priced", sort_array(coalesce(priced_offsets, array())))
        .select(
            "ticker",
            "period_interval",
            "n_bars",
            size(priced_offsets).cast("long").alias("n_priced"),
            "n_outside",
            floor_div(array_max(gaps), SECOND).alias("longest_gap_seconds"),
        )
    )
