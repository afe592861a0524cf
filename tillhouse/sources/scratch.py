"""Scratch storage for intermediate results, shared by all executors and resilient to executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.sources.files import Location

_owned_folders: ContextVar[list[str] | None] = ContextVar(
    "folders of the innermost own_scratch", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the scratch root."""
    path = f"{get_scratch_root(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    if (owned_paths := _owned_folders.get()) is not None:
        owned_paths.append(path)
    return path


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the folders this block allocated with ``new_scratch_folder``. Other threads are unaffected.

    DataFrames read these folders lazily, so results must be written out or consumed inside the block.
    """
    owned_paths: list[str] = []
    token = _owned_folders.set(owned_paths)
    try:
        yield
    finally:
        _owned_folders.reset(token)
        for path in owned_paths:
            Location(spark, path).remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch and read it back to truncate its lineage and give Spark accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_folder(spark, "step")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_nonempty(df: DataFrame) -> DataFrame | None:
    """Materialize ``df``, returning None if it is empty. Rows are counted during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df if observation.get["rows"] else None


def create_small_dataframe(
    spark: SparkSession, records: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python records, such as a run report, without using Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [record[index] for record in records]
        for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
