"""Remove duplicate runs of lines within and across documents, keeping the first occurrence.

Lines are split on `\\n` and compared after trimming ASCII whitespace. Blank lines do not count
toward a run or break it, and are removed only if they fall inside a removed run. A run is removed
if the same sequence of lines starts earlier in the corpus, ordered by document id and line number.
A single line is also a run, so by default only the first occurrence of each line is kept. To
preserve short repeats, raise `min_lines`: a run with fewer lines is then removed only if it has at
least `min_chars` characters.

Null or empty text has no lines and is left unchanged. Rows with the same id and text are treated
as one document and get the same result. Rows that share only an id are ordered by text hash.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from closecall.llm.documents import (
    document_key,
    prepare_for_document_join,
    to_keyed_rows,
    text_or_empty,
)
from closecall.llm.suffix_array import find_maximal_repeats
from closecall.operators.ordered import with_global_rank
from closecall.session import cut_lineage, apply_runtime_settings

MIN_LINES = 1
MIN_CHARS = 100

TRIM_CHARS = " \t\r\x0b\x0c"
# Identify each line by two independent 64-bit hashes to avoid shuffling its text.
DIGEST_COLUMNS = ["digest_1", "digest_2"]


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return `doc_id`, deduplicated `text`, `n_lines`, `n_removed` and `runs` for each input row.

    `runs` holds the document's results from `find_repeated_runs`. `n_lines` is the line count
    before deduplication.
    """
    deduped_df = _remove_repeated_runs(docs, min_lines, min_chars)
    return deduped_df.select("row.doc_id", "row.text", "n_lines", "n_removed", "runs")


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return all rows and columns of `docs`, with duplicate lines removed from `text`."""
    return _remove_repeated_runs(docs, min_lines, min_chars).select("row.*")


def find_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return the maximal runs to remove as document `key` and 0-based `first_line`, `last_line`.

    An earlier occurrence starts at `source_line` of document `source_id`. Runs may overlap.
    """
    apply_runtime_settings(docs.sparkSession)
    lines = _find_repeated_lines(docs)
    # A repeat cannot span a unique line, so only search the segments between unique lines.
    segment_window = Window.partitionBy("key", col("position") - col("ordinal"))
    sequences = lines.select(
        "symbol",
        "position",
        (F.max("position").over(segment_window) + 1).alias("end"),
        count("*").over(segment_window).alias("length"),
    )
    runs = find_maximal_repeats(sequences).withColumn(
        "last", col("position") + col("length") - 1
    )

    cumulative_chars = F.sum("n_chars").over(Window.partitionBy("key").orderBy("line"))
    line_info = struct("key", "line", "n_chars", cumulative_chars.alias("chars_so_far"))
    for join_key in ("position", "last", "source"):
        lookup_df = lines.select(
            col("position").alias(join_key), line_info.alias(f"at_{join_key}")
        )
        runs = runs.join(lookup_df, join_key)
    chars_after_first = col("at_last.chars_so_far") - col("at_position.chars_so_far")
    n_chars = col("at_position.n_chars") + chars_after_first
    return runs.filter((col("length") >= min_lines) | (n_chars >= min_chars)).select(
        "at_position.key",
        col("at_position.line").alias("first_line"),
        col("at_last.line").alias("last_line"),
        col("at_source.key.doc_id").alias("source_id"),
        col("at_source.line").alias("source_line"),
    )


def _find_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur more than once, with a line id (`symbol`) and global `position`."""
    numbered_lines = transform(
        split(text_or_empty(), "\n"),
        lambda line, i: struct(
            i.alias("line"), btrim(line, lit(TRIM_CHARS)).alias("text")
        ),
    )
    non_blank_lines = posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    )
    keyed_df = docs.select(document_key(), "text")
    lines = keyed_df.select("key", non_blank_lines.alias("ordinal", "entry")).select(
        "key",
        "ordinal",
        "entry.line",
        length("entry.text").alias("n_chars"),
        *(xxhash64(lit(name), "entry.text").alias(name) for name in DIGEST_COLUMNS),
    )
    lines = cut_lineage(lines)
    duplicates_df = lines.groupBy(*DIGEST_COLUMNS).count().filter(col("count") > 1)
    symbols = cut_lineage(
        duplicates_df.select(
            *DIGEST_COLUMNS, monotonically_increasing_id().alias("symbol")
        )
    )
    occurrences = lines.join(symbols, DIGEST_COLUMNS).drop(*DIGEST_COLUMNS).distinct()
    return with_global_rank(occurrences, ["key", "line"], "position")


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    run = struct("first_line", "last_line", "source_id", "source_line")
    return runs.groupBy("key").agg(sort_array(collect_list(run)).alias("runs"))


def _remove_repeated_runs(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    runs = prepare_for_document_join(
        find_repeated_runs(docs, min_lines, min_chars), _group_runs_by_document
    )
    joined_df = to_keyed_rows(docs).join(runs, "key", "left")
    line_ranges = transform(
        "runs", lambda run: sequence(run["first_line"], run["last_line"])
    )
    joined_df = joined_df.withColumn("runs", coalesce("runs", array())).withColumns(
        {
            "lines": split("row.text", "\n"),
            "removed": array_distinct(flatten(line_ranges)),
        }
    )
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: get("lines", i)), "\n"
    )
    text = when(size("removed") > 0, deduped_text).otherwise(col("row.text"))
    return joined_df.select(
        col("row").withField("text", text).alias("row"),
        when(col("row.text") != "", size("lines")).otherwise(0).alias("n_lines"),
        size("removed").alias("n_removed"),
        "runs",
    )
