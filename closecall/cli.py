"""Command-line interface: `python -m closecall <command>`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from closecall.analytics.forecasts import MatchStrategy
from closecall.functions.times import utc
from closecall.jobs.commands import COMMANDS, StepResult, run_command
from closecall.jobs.maintenance import fill_categories
from closecall.plans import named_plans
from closecall.session import build_session
from closecall.sources.inputs import INPUT_FORMATS, InputTables
from closecall.sources.store import Store
from closecall.streaming.launch import STREAM_JOBS

_COMMAND_OPTIONS = (
    "since",
    "by",
    "categories",
    "min_volume",
    "min_open_interest",
    "matching",
)


def _build_parser() -> argparse.ArgumentParser:
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="folder of the stored tables")
    store.add_argument(
        "--base", help="read-only folder of tables that the store continues from"
    )

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument("--landing", required=True, help="folder of the landed tables")
    landing.add_argument(
        "--format", choices=INPUT_FORMATS, default="parquet", help="of landed tables"
    )

    run_time = argparse.ArgumentParser(add_help=False)
    run_time.add_argument(
        "--now", type=utc, help="run time in ISO-8601 (default: the present)"
    )

    since = argparse.ArgumentParser(add_help=False)
    since.add_argument("--since", type=utc, help="take settlements from this time on")

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    output.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )

    report = argparse.ArgumentParser(add_help=False, parents=[output])
    report.add_argument(
        "--by", nargs="+", default=(), help="market columns to split the score by"
    )
    report.add_argument("--categories", nargs="+", help="score only these categories")
    report.add_argument("--min-volume", type=int)
    report.add_argument("--min-open-interest", type=int)
    report.add_argument(
        "--matching", choices=list(MatchStrategy), default=MatchStrategy.MATCH_FIRST
    )

    parser = argparse.ArgumentParser(
        prog="closecall", description="Yes/no market data on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.set_defaults(landing=None, now=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = {
        "sync-markets": [store, landing, run_time, since],
        "sync-candles": [store, landing, run_time],
        "brier-score": [store, report],
        "all": [store, landing, run_time, since, report],
    }
    for name, help_text in COMMANDS.items():
        subparsers.add_parser(name, parents=parent_parsers[name], help=help_text)
    subparsers.add_parser(
        "categorise", parents=[store, landing], help="fill series and category"
    )
    subparsers.add_parser(
        "compact", parents=[store], help="rewrite each stored table as one load"
    )
    stream = subparsers.add_parser(
        "stream", parents=[store, landing], help="run a streaming job"
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--every", help="such as '1 minute' (default: stop when caught up)"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most new files in one micro-batch"
    )
    stream.add_argument(
        "--compact-every", type=int, help="batches between rewrites of its tables"
    )
    show = subparsers.add_parser(
        "show", parents=[store, landing, output], help="a stream's result"
    )
    show.add_argument("name", choices=STREAM_JOBS)
    subparsers.add_parser("list", help="list the ready-made queries")
    query = subparsers.add_parser(
        "query", parents=[output], help="run a ready-made query"
    )
    query.add_argument("name", choices=named_plans(), metavar="name")
    query.add_argument("--data", required=True, help="folder of the input tables")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> Sequence[StepResult | str]:
    if args.command == "query":
        return [named_plans()[args.name](spark, args.data)]
    store = Store(
        spark, args.store, InputTables(spark, args.base) if args.base else None
    )
    landing = InputTables(spark, args.landing, args.format) if args.landing else None
    store.create_missing()
    if args.command == "stream":
        job = STREAM_JOBS[args.name](store, landing)
        streams = job.streams(landing, args.files_per_batch)
        job.start(
            *streams, every=args.every, compact_every=args.compact_every
        ).awaitTermination()
        return []
    if args.command == "show":
        return [STREAM_JOBS[args.name](store, landing).result()]
    if args.command == "categorise":
        fill_categories(store, landing.events, landing.series)
        return []
    if args.command == "compact":
        return [f"no longer needed: {folder}" for folder in store.compact()]
    options = {name: getattr(args, name) for name in _COMMAND_OPTIONS if name in args}
    return run_command(
        args.command, store, landing, args.now or datetime.now(UTC), **options
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. A missing or unknown command prints the usage and exits with status 2."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in named_plans().items():
            print(f"{name:<30}{inspect.getdoc(plan).splitlines()[0]}")
        return
    if args.command == "query":
        logging.basicConfig(format="%(message)s")
        logging.getLogger("closecall").setLevel(logging.INFO)
    for result in _run(spark or build_session(args.master), args):
        if not isinstance(result, DataFrame):
            print(result)
        elif args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.show, truncate=False)
