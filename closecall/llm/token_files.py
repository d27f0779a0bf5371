"""Write a corpus as compressed binary files of token ids, and read it back.

The output directory contains one token file per range of document ids, plus a Parquet `manifest`
table that lists them in order. Each task attempt writes to unique file names, and Spark commits
manifest rows only for successful attempts. A lost executor can therefore leave an orphaned file,
but the manifest never references an incomplete one.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from closecall.llm import pfor
from closecall.llm.documents import document_key, text_bytes
from closecall.llm.pieces import to_binary_array, flatten_lists
from closecall.llm.storage import resolve_uri, create_file, open_file
from closecall.llm.token_format import TokenFileReader, TokenFileWriter
from closecall.llm.workers import prepare_workers
from closecall.sources.files import escape_glob

MANIFEST_SCHEMA = "part long, number long, file string, n_documents long, n_tokens long"
TOKENS_PER_FILE = 1 << 27
TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenize: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    percentile: float = pfor.PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to a new directory in id order.

    `tokenize` maps a batch of UTF-8 texts to lists of token ids. Null or empty text produces only
    `end_id`. All rows are written, including duplicates. Rows with the same id are ordered by text
    hash, and null ids sort last.

    The writer rolls over to a new file after the batch that reaches `tokens_per_file` tokens. This
    bounds the size of the indexes a task holds in memory when writing or reading, regardless of
    partition size.
    """
    output_uri = resolve_uri(prepare_workers(docs.sparkSession), output_dir)

    def write_file(name: str, batches: Iterator[pa.RecordBatch]) -> dict:
        """Consume batches until the file is full, leaving the rest for the next file."""
        with create_file(f"{output_uri}/{name}") as file:
            writer, remaining_capacity = (
                TokenFileWriter(file, percentile),
                tokens_per_file,
            )
            for batch in batches:
                ids, offsets = flatten_lists(tokenize(batch["text"]))
                terminated_ids = np.insert(
                    ids.to_numpy().astype(np.uint32), offsets[1:], end_id
                )
                writer.append(batch["doc_id"], np.diff(offsets) + 1, terminated_ids)
                remaining_capacity -= len(terminated_ids)
                if remaining_capacity <= 0:
                    break
            n_documents, n_tokens = writer.finish()
        return {"file": name, "n_documents": n_documents, "n_tokens": n_tokens}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_index, first_batch in enumerate(batches):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.pfor"
            file_stats = write_file(name, itertools.chain([first_batch], batches))
            yield pa.RecordBatch.from_pylist(
                [{"part": partition_id, "number": file_index, **file_stats}]
            )

    sorted_docs = (
        docs.select(document_key(), text_bytes().alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key")
        .select("key.doc_id", "text")
    )
    sorted_docs.mapInArrow(write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_token_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per token file, with its token offset in the corpus as `start`."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{escape_glob(input_dir)}/manifest"
    )
    end_offset = F.sum("n_tokens").over(Window.orderBy("part", "number"))
    return manifest.withColumn("start", end_offset - col("n_tokens"))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: `doc_id`, its token offset in the corpus (`start`), and `ids`.

    `ids` is binary, with a little-endian unsigned 32-bit integer for each token.
    """
    input_uri = resolve_uri(prepare_workers(spark), input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with open_file(f"{input_uri}/{entry['file']}") as file:
                yield from _iter_document_batches(TokenFileReader(file), entry["start"])

    manifest = read_token_manifest(spark, input_dir)
    file_per_task = manifest.repartition(max(manifest.count(), 1))
    return file_per_task.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _iter_document_batches(
    reader: TokenFileReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(
        reader.bounds[:-1] // TOKENS_PER_BATCH, return_index=True
    )
    for start, end in itertools.pairwise([*batch_starts, len(reader.documents)]):
        documents = reader.documents[start:end]
        offsets = reader.bounds[start : end + 1]
        ids = reader.read(offsets[0], offsets[-1])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": offsets[:-1] + file_start,
                "ids": to_binary_array(ids, (offsets - offsets[0]) * ids.itemsize),
            }
        )
