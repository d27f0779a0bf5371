"""Strict parsing of JSON strings that may be truncated or malformed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    try_parse_json,
    when,
    xxhash64,
)

from closecall.functions.conditions import all_of

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "unparsed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def with_json_object(
    df: DataFrame, json_col: str, fields_ddl: str, output_col: str
) -> DataFrame:
    """Parse `json_col` into `output_col`, which is null unless the input is one valid JSON object.

    `from_json` alone ignores content after the first value and returns partial results for
    malformed input. To detect both, the input is wrapped in an array between two sentinels and
    accepted only if exactly those three elements are parsed. Each sentinel holds a hash of the
    input, so the input cannot spoof one. A value whose type does not match `fields_ddl` becomes
    null without affecting the other fields; only those rare rows are parsed a second time, to
    distinguish type mismatches from syntax errors.
    """
    hashed_df = df.withColumn("_hash", xxhash64(json_col))
    sentinel = concat(lit('{"_seal":'), col("_hash").cast("string"), lit("}"))
    wrapped = concat(
        lit('{"items":['), sentinel, lit(","), json_col, lit(","), sentinel, lit("]}")
    )
    schema = f"items array<struct<{fields_ddl}, _seal bigint>>, unparsed string"
    # The generator blocks predicate pushdown, which would re-parse the JSON in every filter.
    parsed_df = hashed_df.withColumn(
        "_json", explode(array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )
    items = col("_json.items")
    corrupt_record = col("_json.unparsed")
    is_valid = all_of(
        size(items) == 3,
        *[get(items, index)["_seal"] == col("_hash") for index in (0, 2)],
        corrupt_record.isNull() | try_parse_json(corrupt_record).isNotNull(),
    )
    content = when(is_valid, get(items, 1).dropFields("_seal"))
    return parsed_df.withColumn(output_col, content).drop("_json", "_hash")
