"""The three pipeline commands that turn landed pages into the accuracy report."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from closecall.analytics.accuracy import build_accuracy_report
from closecall.jobs.candle_backfill import BackfillResult, backfill_candles
from closecall.jobs.market_sync import MarketSyncResult, sync_markets
from closecall.sources.inputs import InputTables
from closecall.sources.store import Store

COMMANDS = {
    "sync-markets": "upsert newly settled markets from landed listing pages",
    "sync-candles": "store the landed bars of markets that have none yet",
    "brier-score": "report the accuracy of prices at each horizon before close",
    "all": "run the three commands above in turn",
}

StepResult = MarketSyncResult | BackfillResult | DataFrame


def run_command(
    command: str | None,
    store: Store,
    landing: InputTables | None,
    now: datetime,
    since: datetime | None = None,
    **report_options,
) -> list[StepResult]:
    """Run one command, or `all`, and return the result of each step.

    Steps share state only through the store's tables, so they can run in one process or in
    separate ones. `since` overrides the market sync's checkpoint.
    `report_options` are passed to `build_accuracy_report`.
    """
    if command not in COMMANDS:
        usage = "".join(
            f"\n  {name:<14}{description}" for name, description in COMMANDS.items()
        )
        raise ValueError(f"unknown command {command!r}; usage:{usage}")
    steps: dict[str, Callable[[], StepResult]] = {
        "sync-markets": lambda: sync_markets(store, landing.market_pages, now, since),
        "sync-candles": lambda: backfill_candles(store, landing.candle_pages, now),
        "brier-score": lambda: build_accuracy_report(
            store.markets.read(), store.candles.read(), **report_options
        ),
    }
    store.create_missing()
    return [step() for name, step in steps.items() if command in (name, "all")]
