"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cartlake.storage.files import Location
from cartlake.storage.scratch import new_scratch_path

# Intermediate arrays are many times larger than their input, so batches are split to this size.
BATCH_BYTES = 4 << 20

PACKAGE = Path(__file__).parents[1]

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def batch_udf(
    spark: SparkSession, func: Callable, return_ddl: str
) -> Callable[..., Column]:
    """Build a UDF from ``func``, which maps one Arrow array per argument to one value per row."""
    ship_package(spark)
    return_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for arguments in batches:
            for chunk in _split_batch(pa.RecordBatch.from_struct_array(arguments)):
                yield pa.array(func(*chunk.columns), arrow_type)

    # Declared non-deterministic only so that the optimizer never evaluates it twice.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return lambda *arguments: udf(F.struct(*arguments))


def map_batches(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    whole_runs_of: str | None = None,
) -> DataFrame:
    """Apply ``func`` to each batch. It takes one Arrow array per column and returns output columns.

    If ``whole_runs_of`` names a column, consecutive rows with the same value in that column are
    passed in the same call.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        for chunk in (
            _align_batches_to_groups(chunks, whole_runs_of) if whole_runs_of else chunks
        ):
            yield pa.record_batch(list(func(*chunk.columns)), schema=arrow_schema)

    return df.mapInArrow(apply, schema)


def iter_fields_by_row(lists: pa.ListArray) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield one array per field for each list of numeric structs, treating null lists as empty."""
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
    return zip(
        *(np.split(field.to_numpy(), ends[:-1]) for field in lists.flatten().flatten())
    )


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors once per context, unless it was loaded from an archive."""
    context = spark.sparkContext
    if context in _contexts_with_package or not PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_scratch_path(spark, PACKAGE.name)}.zip"
    Location(spark, path).create(buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > BATCH_BYTES:
        middle = len(batch) // 2
        yield from _split_batch(batch[:middle])
        yield from _split_batch(batch[middle:])
    elif len(batch):
        yield batch


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], group_column: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for input_batch in batches:
        batch = pa.concat_batches([*buffered, input_batch])
        keys = batch[group_column].to_numpy()
        last_group_start = np.flatnonzero(keys != keys[-1]).max(initial=-1) + 1
        if last_group_start:
            yield batch[:last_group_start]
        buffered = [batch[last_group_start:]]
    yield from buffered
