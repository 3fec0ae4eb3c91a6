"""Run Arrow and NumPy code inside Spark tasks on batches of bounded size."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.session import repartition_for_parallelism
from skyledger.sources import filesystem
from skyledger.sources.scratch import create_temp_dir

# One Arrow array, NumPy array or list per output column.
Columns = Sequence[Any]

_SLICE_BYTES = 4 * 1024 * 1024
_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def normalized_text() -> Column:
    """Normalise ``text`` for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def add_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Expand a struct into top-level columns, overwriting columns with the same names.

    Expanding through a generator prevents the optimiser from duplicating the struct expression in
    every filter and projection that references one of its fields.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, struct_col)
        .drop(*field_names)
        .select("*", F.inline(F.array(temp_col)))
        .drop(temp_col)
    )


def add_columns(
    df: DataFrame, schema: str, func: Callable[..., Columns], *input_cols: Column | str
) -> DataFrame:
    """Add columns by applying ``func`` to ``input_cols`` as Arrow arrays, a few megabytes at a time."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        chunks = [
            func(*(array[start:end] for array in arrays))
            for start, end in iter_slices(arrays[0])
        ]
        return pa.concat_arrays(
            [
                _to_record_batch(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )

    return add_fields(
        df, F.arrow_udf(process_batch, spark_schema)(*input_cols), spark_schema.names
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and return its output as a DataFrame."""
    spark_schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(cols, arrow_schema) for cols in func(batches)
        ),
        spark_schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: str,
    func: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
) -> DataFrame:
    """Map each group to the NumPy columns returned by ``func``. The caller must limit the group size.

    Unlike ``applyInArrow``, this transfers many groups per record batch, so small groups have little overhead.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for groups in _iter_complete_groups(batches, keys):
            yield [np.concatenate(chunks) for chunks in zip(*map(func, groups))]

    return map_batches(
        repartition_for_parallelism(df, *keys).sortWithinPartitions(*keys),
        schema,
        process_partition,
    )


def iter_slices(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Split a string or list array into row ranges of a few megabytes each, plus at most one oversized value."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // _SLICE_BYTES
    return pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(values)]
    )


def flatten_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``bounds``. This is the inverse of `flatten_utf8`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert ``lengths`` to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the groups completed by each batch. Input must be sorted by ``keys``."""
    pending: list[pa.RecordBatch] = []
    for input_batch in batches:
        batch = pa.concat_batches([*pending, input_batch])
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        group_starts = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]
        pending = [batch.slice(group_starts[-1])]
        if len(group_starts) > 1:
            yield [
                batch.slice(start, end - start) for start, end in pairwise(group_starts)
            ]
    if pending:
        yield pending


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _prepare_arrow_task(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    _distribute_package(spark)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _distribute_package(spark: SparkSession) -> None:
    """Distribute this package to executors. If it was loaded from an archive, they already have it."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{create_temp_dir(spark, 'code')}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_package.add(spark.sparkContext)
