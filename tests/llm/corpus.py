"""Small test corpora and helpers. All texts here are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key",
    "row",
    "size",
    "score",
    "fingerprint",
    "bytes",
    "lines",
    "runs",
    "slot",
)

VERY_LONG_TEXT = " ".join(f"w{i % 9973}" for i in range(150_000))

# Null and blank texts, null and duplicate IDs, a duplicate row, ties, and non-ASCII text.
EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, " \t\r\n\x0b\x0c"),
    (None, "a row without an id"),
    (None, None),
    (1003, "a row that stands twice"),
    (1003, "a row that stands twice"),
    (1004, "two texts that share an id"),
    (1004, "Two texts, but just ONE id."),
    (-5, "tie tie"),
    (1005, "ti etie"),
    (1006, "Ünï\u00a0cödé 日本語\u3000 😀 ǅ İ ΣΑΣ e\u0301 \x00 \x1c end"),
    (1007, VERY_LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of (doc_id, text[, source]) rows plus columns to test name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array(
            [row[2] if len(row) > 2 else None for row in rows], pa.string()
        ),
    }
    extra_columns = {
        name: pa.array([name] * len(rows), pa.string()) for name in CLASHING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(
        n_partitions
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate `n_words` words from random syllables."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on ul".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_unchanged(result: DataFrame, docs: DataFrame) -> None:
    """Assert that `result` has the same schema as `docs` and contains only rows from `docs`."""
    assert result.dtypes == docs.dtypes
    assert set(to_multiset(result)) <= set(to_multiset(docs))
