"""Temporary session config overrides for a step. They affect performance, never results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
REQUIRE_ALL_CLUSTER_KEYS = "spark.sql.requireAllClusterKeysForCoPartition"
SMALL_TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 1024**2,
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
}
# For tasks that sort their entire input, which takes about ten times its size on disk.
SORTED_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": 32 * 1024**2}

_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_values: dict[tuple[SparkSession, str], str | None] = {}
_ref_count_lock = threading.Lock()


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session-wide setting. The first thread to enter sets it, and the last to exit restores it."""
    key = spark, name
    with _ref_count_lock:
        if not _ref_counts[key]:
            _original_values[key] = spark.conf.get(name, None)
            spark.conf.set(name, value)
        _ref_counts[key] += 1
    try:
        yield
    finally:
        with _ref_count_lock:
            _ref_counts[key] -= 1
            if not _ref_counts[key]:
                del _ref_counts[key]
                if (original_value := _original_values.pop(key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete each action's shuffle files when it ends instead of at the driver's next GC."""
    return _override_setting(spark, SHUFFLE_CLEANUP, "true")


def allow_subset_copartitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, avoid reshuffling join inputs that are co-partitioned on a subset of the join keys."""
    return _override_setting(spark, REQUIRE_ALL_CLUSTER_KEYS, "false")


@contextmanager
def small_tasks(
    spark: SparkSession, limits: Mapping[str, int] = SMALL_TASK_SETTINGS
) -> Iterator[None]:
    """Within this context, cap task input sizes at ``limits``, keeping any session setting that is already lower.

    Spark sizes tasks by compressed bytes. Rows of a few integers compress so well that a hash table of them, let
    alone of their pairs, is dozens of times larger.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with ExitStack() as stack:
        for name, max_bytes in limits.items():
            stack.enter_context(
                _override_setting(
                    spark, name, str(min(max_bytes, parse_bytes(spark.conf.get(name))))
                )
            )
        yield
