"""Run vectorized kernels over a text column inside Spark tasks, in batches of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.workspace import ship_package

# A text batch ends once it reaches this many bytes, which bounds working memory per task.
BATCH_BYTES = 1 << 20

Columns = dict[str, pa.Array | np.ndarray | list]
Batches = Iterator[list[pa.Array]]
Results = Iterator[Columns]


def sanitize_text(column: str) -> Column:
    """Convert the column to valid UTF-8 and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid4().hex}"


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build a list array by slicing `values` between consecutive `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_by_bytes(columns: Sequence[pa.Array], batch_bytes: int) -> Batches:
    """Split parallel arrays at row boundaries, based on the first array's string or list sizes."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    sizes = length_fn(columns[0]).to_numpy().astype(np.int64)
    batch_starts = np.unique(
        (sizes.cumsum() - sizes) // batch_bytes, return_index=True
    )[1]
    for start, end in pairwise([*batch_starts, len(sizes)]):
        yield [column[start:end] for column in columns]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema
    )


def apply_text_kernel(
    df: DataFrame,
    kernel: Callable[..., Columns],
    inputs: Sequence[Column],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply `kernel` to Arrow arrays of `inputs` and return a struct column with `output_schema`.

    The first input must be the text column. Only `inputs` are sent to Python, not the rest of `df`.
    """
    ship_package(df.sparkSession)
    result_type = StructType.fromDDL(output_schema)
    schema = to_arrow_schema(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in _split_by_bytes(batch.flatten(), batch_bytes):
                yield _to_record_batch(kernel(*columns), schema).to_struct_array()

    return F.arrow_udf(apply, result_type)(F.struct(*inputs))


def apply_partition_kernel(
    df: DataFrame,
    kernel: Callable[[Batches], Results],
    output_schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `kernel` to each partition's batch iterator. The text column must come first."""
    ship_package(df.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_by_bytes(batch.columns, batch_bytes)
        )
        return (_to_record_batch(columns, schema) for columns in kernel(chunks))

    return df.mapInArrow(apply, output_schema)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate `struct` once and add its fields as columns, replacing any with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
