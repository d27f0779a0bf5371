"""Python worker utilities: package distribution, Arrow batch size limits and cached state."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Hashable
from pathlib import Path
from typing import Any, TypeVar

from pyspark.sql import SparkSession

import closecall
from closecall.llm.storage import resolve_uri, write_bytes
from closecall.session import (
    get_shared_dir,
    get_shuffle_partitions,
    apply_runtime_settings,
)

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Groups are hash-partitioned across tasks, so each task needs several to avoid skew.
GROUPS_PER_TASK = 4

State = TypeVar("State")

_prepared_contexts = weakref.WeakSet()
_worker_state_cache: dict[Hashable, Any] = {}


def prepare_workers(spark: SparkSession) -> SparkSession:
    """Set the Arrow batch byte limit, unless already set, and ship the package to the executors."""
    apply_runtime_settings(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    package_dir = Path(closecall.__file__).parent
    # If this is not a directory, the package came from an archive Spark has already distributed.
    if package_dir.is_dir() and spark.sparkContext not in _prepared_contexts:
        zip_path = f"{get_shared_dir(spark)}/closecall-{uuid.uuid4().hex}.zip"
        write_bytes(spark, zip_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(resolve_uri(spark, zip_path))
        _prepared_contexts.add(spark.sparkContext)
    return spark


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def choose_group_count(spark: SparkSession, n_rows: int, rows_per_group: int) -> int:
    """Choose enough hash groups to average at most `rows_per_group` rows and use every task."""
    return max(
        GROUPS_PER_TASK * get_shuffle_partitions(spark), -(-n_rows // rows_per_group)
    )


def get_worker_state(key: Hashable, factory: Callable[[], State]) -> State:
    """Return state shared by the tasks of one Python worker, calling `factory` on a cache miss.

    Only the latest entry is cached, which bounds worker memory. The state must be a pure cache: a
    task on a new executor rebuilds it and must produce the same result.
    """
    if key not in _worker_state_cache:
        _worker_state_cache.clear()
        _worker_state_cache[key] = factory()
    return _worker_state_cache[key]
