"""Run Python functions on executors over Arrow batch slices of bounded size."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Location
from tillhouse.sources.scratch import get_scratch_root

SLICE_BYTES = 2 * 1024**2

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so that it does not need to be installed on them."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package = Path(__file__).resolve().parents[1]
        archive = io.BytesIO()
        if package.is_dir():
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in package.rglob("*.py"):
                    zip_file.write(module, module.relative_to(package.parent))
            location = Location(
                spark, f"{get_scratch_root(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
            )
            location.publish_bytes(archive.getvalue())
            spark.sparkContext.addPyFile(location.path)
        _shipped_contexts.add(spark.sparkContext)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``limit`` bytes in ``column``. Individual values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to each slice of ``df``. It must return the columns of ``schema``, keyed by name."""
    ship_library(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(batches, column, limit):
            yield pa.record_batch(function(batch_slice))

    return df.mapInArrow(process_partition, schema)
