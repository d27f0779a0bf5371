"""Literal expressions for small constant collections, used to fan out rows without a join."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    explode,
    from_json,
    inline,
    lit,
    map_from_arrays,
    try_element_at,
)


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal of the given SQL type."""
    json_str = json.dumps(value, default=datetime.isoformat)
    return from_json(lit(json_str), data_type, {"mode": "FAILFAST"})


def map_lookup(mapping: Mapping[int, Any], key_col: str, value_type: str) -> Column:
    """Look up an integer column in a constant mapping, returning null for missing keys."""
    keys = typed_literal(list(mapping), "array<int>")
    values = typed_literal(list(mapping.values()), f"array<{value_type}>")
    return try_element_at(map_from_arrays(keys, values), key_col)


def explode_values(values: Iterable[Any], data_type: str) -> Column:
    """Return a generator expression that emits one row per value."""
    return explode(typed_literal(list(values), f"array<{data_type}>"))


def explode_records(records: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Return a generator expression that emits one row per record, given a DDL `schema`."""
    return inline(typed_literal(list(records), f"array<struct<{schema}>>"))


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of records that can be evaluated without a Python worker."""
    return spark.range(0, 1, 1, 1).select(explode_records(records, schema))
