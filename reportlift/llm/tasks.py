"""Run vectorized Python kernels on text columns in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from reportlift.llm.arrays import lengths_to_offsets, slice_by_budget

Kernel = Callable[..., Mapping[str, object]]
Made = TypeVar("Made")

# Small enough for a kernel's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def annotate(
    df: DataFrame,
    inputs: list[Column],
    output_schema: str,
    kernel_factory: Callable[[], Kernel],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``output_schema`` (a DDL string), replacing existing columns with the same names.

    Each task calls ``kernel_factory`` once. The kernel receives one Arrow array per input, sliced to about
    ``slice_bytes`` in total, and returns a mapping of output names to values. No other column leaves the JVM.
    """
    schema = StructType.fromDDL(output_schema)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or kernel_factory()
            columns = batch.flatten()
            for chunk in slice_by_budget(_row_bytes(batch), slice_bytes):
                values = kernel(*(column[chunk] for column in columns))
                arrays = [_as_array(values[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    temp_col = f"_{uuid.uuid4().hex}"
    arguments = struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    output_cols = {name: col(temp_col)[name] for name in schema.names}
    # Catalyst would inline a deterministic UDF into every filter on its result, evaluating it twice.
    return (
        df.withColumn(temp_col, compute.asNondeterministic()(arguments))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], Made], payload: bytes
) -> Callable[[], Made]:
    """Return a getter for use in tasks that lazily computes ``factory(payload)`` once per Python worker."""
    # Workers cache broadcast values across tasks.
    cache = spark.sparkContext.broadcast({"recipe": payload})

    def get_or_create() -> Made:
        if "made" not in cache.value:
            cache.value["made"] = factory(cache.value["recipe"])
        return cache.value["made"]

    return get_or_create


def _row_bytes(values: pa.Array) -> np.ndarray:
    """Estimate the size of each value in bytes, including nested values."""
    if pa.types.is_struct(values.type):
        return sum(map(_row_bytes, values.flatten()))
    if pa.types.is_list(values.type):
        lengths = pc.list_value_length(values).fill_null(0).to_numpy()
        return np.diff(
            lengths_to_offsets(_row_bytes(values.flatten()))[
                lengths_to_offsets(lengths)
            ]
        )
    if pa.types.is_primitive(values.type):
        return np.broadcast_to(values.type.bit_width // 8, len(values))
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def _as_array(values, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
