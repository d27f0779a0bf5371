"""Checks for not-null, primary key and ticker foreign key constraints, which Parquet lacks."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from closecall.functions.conditions import all_of, explode_matching_labels
from closecall.operators.joins import prepare_for_skewed_join
from closecall.operators.merge import anti_join
from closecall.schemas import TableSpec

PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"


class IntegrityError(ValueError):
    """Raised when rows about to be written violate a table's constraints."""


def _null_checks(spec: TableSpec) -> dict[str, Column]:
    return {f"not_null:{name}": isnull(name) for name in spec.required}


def _has_non_null_key(spec: TableSpec) -> Column:
    return all_of(*[isnotnull(name) for name in spec.key])


def _aggregate_checks(
    df: DataFrame,
    spec: TableSpec,
    markets: DataFrame | None,
    **extra_conditions: Column,
) -> DataFrame:
    """Return a single row with a count for each check and for each of `extra_conditions`."""
    conditions = _null_checks(spec) | extra_conditions
    per_key = df.groupBy(*spec.key).agg(
        F.count("*").alias("_copies"),
        *[count_if(condition).alias(name) for name, condition in conditions.items()],
    )
    counts = {name: col(name) for name in conditions}
    counts[PRIMARY_KEY] = when(_has_non_null_key(spec), col("_copies") - 1)
    if markets is not None:
        known_tickers = markets.select("ticker").withColumn("_known", lit(True))
        per_key = per_key.join(known_tickers, "ticker", "left")
        counts[FOREIGN_KEY] = when(
            isnotnull("ticker") & isnull("_known"), col("_copies")
        )
    return per_key.agg(
        *[coalesce(F.sum(count), lit(0)).alias(name) for name, count in counts.items()]
    )


def count_violations(
    df: DataFrame, spec: TableSpec, markets: DataFrame | None = None
) -> DataFrame:
    """Return `table_name`, `check_name` and `n_violations` for each check, in a single scan.

    Every row after the first for a key is a primary key violation; keys containing a null are left
    to the not-null checks. If `markets` is given (one row per ticker), every row with a ticker
    missing from it is a foreign key violation.
    """
    totals = _aggregate_checks(df, spec, markets)
    with_table_name = totals.withColumn("table_name", lit(spec.name))
    return with_table_name.unpivot(
        "table_name", totals.columns, "check_name", "n_violations"
    )


def offending_rows(
    df: DataFrame,
    spec: TableSpec,
    arrival_order: Sequence[str],
    markets: DataFrame | None = None,
) -> DataFrame:
    """Return the rows counted by `count_violations`: `table_name`, `check_name` and JSON `record`.

    Rows with the same key are ordered by `arrival_order`; all but the first are violations.
    """
    sort_key = struct(*arrival_order)
    duplicate_keys = (
        df.groupBy(*spec.key)
        .agg(F.min(sort_key).alias("_first"), F.count("*").alias("_copies"))
        .filter(col("_copies") > 1)
    )
    duplicates = df.join(
        prepare_for_skewed_join(duplicate_keys), list(spec.key)
    ).filter(sort_key != col("_first"))
    checks = [
        (df, explode_matching_labels(_null_checks(spec))),
        (duplicates, lit(PRIMARY_KEY)),
    ]
    if markets is not None:
        orphans = anti_join(df.filter(isnotnull("ticker")), markets, ["ticker"])
        checks.append((orphans, lit(FOREIGN_KEY)))
    table_name = lit(spec.name).alias("table_name")
    record = to_json(struct(*df.columns)).alias("record")
    return reduce(
        DataFrame.unionByName,
        [
            check_df.select(table_name, check_name.alias("check_name"), record)
            for check_df, check_name in checks
        ],
    )


def require_valid(
    df: DataFrame,
    spec: TableSpec,
    markets: DataFrame | None = None,
    counted: str = "true",
) -> int:
    """Raise `IntegrityError` unless `df` passes every check.

    Returns the number of rows matching the SQL predicate `counted`, computed in the same scan.
    """
    (totals,) = _aggregate_checks(df, spec, markets, _counted=expr(counted)).collect()
    counts = totals.asDict()
    n_matching = counts.pop("_counted")
    if details := ", ".join(
        f"{check} ({count})" for check, count in counts.items() if count
    ):
        raise IntegrityError(f"rows for {spec.name} break {details}")
    return n_matching
