"""Conform a DataFrame to the schema of its sink."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, floor, lit, substring, when
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructField,
    StructType,
    VarcharType,
)

from tillhouse.functions.dates import whole_seconds
from tillhouse.functions.names import column

# Field metadata that marks a sink's timestamp column as having no fractional seconds.
WHOLE_SECONDS_METADATA = {"whole_seconds": True}

# Type families, narrowest first. Spark can read a Parquet column as any wider type in the same family.
INTEGERS = (ByteType(), ShortType(), IntegerType(), LongType())
FLOATS = (FloatType(), DoubleType())
# The narrowest decimal type that Spark can read each Parquet integer type as.
INTEGER_TO_DECIMAL = dict.fromkeys(INTEGERS, DecimalType(10, 0)) | {
    LongType(): DecimalType(20, 0)
}
MAX_DECIMAL_PRECISION = 38


def _cast_to_sink_type(source_type: DataType, sink: StructField) -> Column:
    value = column(sink.name)
    target_type = sink.dataType
    if isinstance(source_type, BooleanType) and isinstance(target_type, NumericType):
        raise ValueError(
            f"boolean column {sink.name} cannot be stored as {target_type.simpleString()}"
        )
    if isinstance(target_type, VarcharType):
        return substring(value.cast("string"), 1, target_type.length)
    if (
        isinstance(source_type, FractionalType)
        and isinstance(target_type, DecimalType)
        and source_type != target_type
    ):
        scale = lit(target_type.scale)
        return (
            when(value < 0, ceil(value, scale))
            .otherwise(floor(value, scale))
            .cast(target_type)
        )
    if sink.metadata == WHOLE_SECONDS_METADATA:
        return whole_seconds(value.cast(target_type))
    return value.cast(target_type)


def conform(rows: DataFrame, sink: StructType) -> DataFrame:
    """Select and cast the columns of ``rows`` to match the sink schema.

    Values are truncated, never rounded: strings to the varchar length, numbers to the target scale and timestamps
    to dates. Booleans can be cast to strings but not to numbers, and a column missing from ``rows`` is an error.
    """
    if rows.schema.simpleString() == sink.simpleString() and all(
        field.metadata != WHOLE_SECONDS_METADATA for field in sink
    ):
        return rows
    return rows.select(
        [
            _cast_to_sink_type(rows.schema[field.name].dataType, field).alias(
                field.name
            )
            for field in sink
        ]
    )


def widen_type(stored: DataType, incoming: DataType) -> DataType:
    """Return a numeric type that fits both and is compatible with the stored files, or ``stored`` if there is none."""
    for family in (INTEGERS, FLOATS):
        if stored in family and incoming in family:
            return max(stored, incoming, key=family.index)
    promoted = [
        INTEGER_TO_DECIMAL[dtype] if dtype in INTEGERS else dtype
        for dtype in (stored, incoming)
    ]
    if not all(isinstance(dtype, DecimalType) for dtype in promoted):
        return stored
    scale = max(dtype.scale for dtype in promoted)
    precision = scale + max(dtype.precision - dtype.scale for dtype in promoted)
    return (
        DecimalType(precision, scale) if precision <= MAX_DECIMAL_PRECISION else stored
    )


def evolved(
    rows: DataFrame,
    sink: StructType,
    required: Collection[str] = (),
    fixed: Collection[str] = (),
) -> DataFrame:
    """Conform ``rows`` to the sink with schema evolution, appending new columns with their own types.

    Column names match case-insensitively, as elsewhere in Spark. A missing column is filled with nulls, or raises an
    error if it is ``required``. Sink types are widened with ``widen_type``, except for the ``fixed`` columns.
    """
    canonical_names = {name.lower(): name for name in sink.names}
    rows = rows.toDF(
        *(canonical_names.get(name.lower(), name) for name in rows.columns)
    )
    if missing := [name for name in required if name not in rows.columns]:
        raise ValueError(f"the rows lack the columns {missing}")
    nulls = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in sink
        if field.name not in rows.columns
    )
    new_fields = [field for field in rows.schema if field.name not in sink.names]
    rows = rows.select("*", *nulls)

    def widen_field(field: StructField) -> StructField:
        widened_type = widen_type(field.dataType, rows.schema[field.name].dataType)
        return (
            field
            if field.name in fixed
            else StructField(field.name, widened_type, metadata=field.metadata)
        )

    return conform(rows, StructType([*map(widen_field, sink), *new_fields]))
