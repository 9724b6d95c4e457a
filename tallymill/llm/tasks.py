"""Helpers for running NumPy and Arrow code in Spark tasks on size-limited batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.arrays import lengths_to_offsets
from tallymill.operators.columns import named
from tallymill.storage import (
    join_path,
    qualify_path,
    create_scratch_folder,
    make_unique_name,
    write_bytes,
)

BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1_024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts = WeakSet()


def prepare_tasks(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the size of Arrow batches sent to Python.

    Several copies of each batch are held off-heap, and Spark's default is 64 MB. The lower limit
    stays set because evaluation is lazy. A value already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    if spark.sparkContext not in _prepared_contexts:
        _ship_library(spark)
        _prepared_contexts.add(spark.sparkContext)


def _ship_library(spark: SparkSession) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        queue = [("tallymill", files("tallymill"))]
        for name, entry in queue:
            if entry.is_dir():
                queue += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = join_path(
        create_scratch_folder(spark).path, make_unique_name("tallymill") + ".zip"
    )
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str | int,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of up to ``max_rows`` rows and about ``max_bytes`` in ``column``.

    A row larger than ``max_bytes`` gets its own slice.
    """
    for batch in batches:
        values = batch.column(column)
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, n_rows)
            start += n_rows


def annotate(
    df: DataFrame,
    input_types: dict[str, str],
    compute_fn: Callable[..., Sequence],
    result_ddl: str,
    consume: bool = False,
) -> DataFrame:
    """Compute and append the columns defined by ``result_ddl``, without a shuffle.

    Args:
        input_types: maps each column passed to ``compute_fn`` as an Arrow array to the type it is
            cast to. The size of the first column determines the number of rows per call.
        compute_fn: returns one array or list per result column.
        consume: drop the input columns from the output. Other columns are kept unless a result
            column has the same name.
    """
    prepare_tasks(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    result_types = [to_arrow_type(field.dataType) for field in result_schema]
    df = df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in input_types.items()}
    )
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in input_types]
    dropped_names = {
        name.lower()
        for name in [*result_schema.names, *(input_types if consume else ())]
    }
    passthrough_indices = [
        i for i, name in enumerate(column_names) if name not in dropped_names
    ]

    # Alias columns by position to support arbitrary and duplicate column names.
    output_schema = StructType()
    for i, field in enumerate(
        [*(df.schema[i] for i in passthrough_indices), *result_schema]
    ):
        output_schema.add(f"out{i}", field.dataType)

    def append_results(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_indices[0]):
            results = compute_fn(*(batch.column(i) for i in input_indices))
            columns = [
                _to_arrow_array(values, dtype)
                for values, dtype in zip(results, result_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *columns],
                names=output_schema.names,
            )

    annotated_df = df.toDF(*(f"in{i}" for i in range(len(column_names)))).mapInArrow(
        append_results, output_schema
    )
    return annotated_df.toDF(
        *(df.columns[i] for i in passthrough_indices), *result_schema.names
    )


def _to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_strings(texts: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in to_utf8_bytes(texts)]
