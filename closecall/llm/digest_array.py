"""A large read-only string map that tasks can query without loading it into memory.

Entries are sorted by the 64-bit xxHash of their key and written as Arrow files. Each executor gets
one copy on local disk, which its Python workers share through memory mapping. A lookup runs a
binary search on the digests and then compares the stored key, so hash collisions cause neither
false positives nor false negatives.
"""

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, shiftright, xxhash64
from xxhash import xxh64_intdigest

from closecall.llm.storage import resolve_uri, create_file
from closecall.llm.workers import prepare_workers
from closecall.session import cut_lineage, new_work_dir

SPARK_HASH_SEED = 42
ENTRY_OVERHEAD = 16
SHARD_BYTES = 64 << 20
MAX_BYTES = 16 << 30


@dataclass(frozen=True)
class ShardedDigestMap:
    """A lightweight handle to a map's shard files, serialized with each task."""

    files: dict[int, str]
    n_shards: int
    digest_bits: int

    def look_up(self, keys: Sequence[bytes]) -> dict[bytes, str]:
        """Return the entries for the given keys, omitting keys that are not in the map."""
        hashes = np.array(
            [xxh64_intdigest(key, SPARK_HASH_SEED) for key in keys], np.uint64
        )
        digests = hashes.view(np.int64) >> (64 - self.digest_bits)
        shards = digests % self.n_shards
        lookup_keys = pa.array(keys, pa.binary())
        matches = {}
        for shard, filename in self.files.items():
            key_indices = np.flatnonzero(shards == shard)
            with pa.memory_map(SparkFiles.get(filename)) as mapped_file:
                entries = pa.ipc.open_file(mapped_file).get_batch(0)
                matches |= _probe(
                    entries, digests[key_indices], lookup_keys.take(key_indices)
                )
        return matches


def _probe(
    entries: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> dict[bytes, str]:
    stored_digests = entries["digest"].to_numpy()
    positions = np.searchsorted(stored_digests, digests, side="left")
    ends = np.searchsorted(stored_digests, digests, side="right")
    matches = {}
    while len(pending := np.flatnonzero(positions < ends)):
        candidates = entries.take(positions[pending])
        confirmed = candidates.filter(pc.equal(candidates["key"], keys.take(pending)))
        matches.update(
            zip(
                confirmed["key"].to_pylist(),
                confirmed["value"].to_pylist(),
                strict=True,
            )
        )
        positions += 1
    return matches


def build_digest_map(
    entries: DataFrame,
    max_bytes: int = MAX_BYTES,
    shard_bytes: int = SHARD_BYTES,
    digest_bits: int = 64,
) -> ShardedDigestMap:
    """Write (`key`, `value`) rows with unique keys to shared storage, one file per shard.

    Every executor stores a full copy, so a map larger than `max_bytes` raises `ValueError`.
    """
    spark = prepare_workers(entries.sparkSession)
    digest = shiftright(xxhash64("key"), 64 - digest_bits).alias("digest")
    entries = cut_lineage(entries.select(digest, col("key").cast("binary"), "value"))
    entry_bytes = octet_length("key") + octet_length("value") + ENTRY_OVERHEAD
    n_bytes = entries.agg(F.sum(entry_bytes)).first()[0] or 0
    if n_bytes > max_bytes:
        raise ValueError(
            f"the map takes {n_bytes} bytes per executor; max_bytes is {max_bytes}"
        )
    n_shards = n_bytes // shard_bytes + 1
    output_dir = resolve_uri(spark, new_work_dir(spark, "digests"))

    def write_shard(shard_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        # Each task attempt writes to a unique path; only the successful one reaches the driver.
        uri = f"{output_dir}/{uuid.uuid4().hex}.arrow"
        table = table.drop("shard").sort_by("digest").combine_chunks()
        with create_file(uri) as file, pa.ipc.new_file(file, table.schema) as writer:
            writer.write_table(table)
        return pa.table({"shard": list(shard_key), "uri": [uri]})

    shard_uris = (
        entries.withColumn("shard", pmod("digest", lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(write_shard, "shard long, uri string")
        .collect()
    )
    for _, uri in shard_uris:
        spark.sparkContext.addFile(uri)
    files = {shard: posixpath.basename(uri) for shard, uri in shard_uris}
    return ShardedDigestMap(files, n_shards, digest_bits)
