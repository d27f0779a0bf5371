"""Predefined queries: functions that take a SparkSession and the input table directory.

A plan only selects inputs and arguments; the logic lives in the other packages. Plans that write
tables use a new directory under `spark.checkpoint.dir` and never modify their input.

Each module has a companion `<module>_sql.py` with equivalent queries in DuckDB SQL. The library
does not run that SQL; it is an independent reference implementation for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closecall.plans import (
    accuracy,
    audits,
    books,
    lookups,
    models,
    prices,
    streams,
    sync,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (sync, audits, lookups, accuracy, prices, books, models, streams)


def named_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return {
        name: plan
        for module in MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
