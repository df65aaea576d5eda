"""Helpers for running vectorized code on size-bounded batches of text in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.filesystem import join_path, create_file
from cinelake.scratch import new_folder_path

# Vectorized code needs tens of bytes of memory per byte of text in a batch.
SLICE_BYTES = 2**20

# A batch's columns in schema order, as Arrow arrays, NumPy arrays or lists.
Columns = Sequence

_PACKAGE = __name__.partition(".")[0]
_contexts_with_library = WeakSet()


def map_partitions(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to executors and run `work`, which yields columns, via `mapInArrow`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    _distribute_library(rows.sparkSession)

    def process_partition(batches):
        for columns in work(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def map_texts(
    rows: DataFrame, work: Callable[[pa.Array], Columns], added_schema: str
) -> DataFrame:
    """Replace `text` with the `added_schema` columns that `work` computes per batch of texts."""

    def process_partition(batches):
        for batch in slice_batches(batches):
            yield [*batch.drop_columns("text").columns, *work(batch["text"])]

    return map_partitions(
        rows, process_partition, _build_output_schema(rows, added_schema)
    )


def explode_texts(
    rows: DataFrame, work: Callable[[bytes], Columns], added_schema: str
) -> DataFrame:
    """Explode `text` into zero or more `added_schema` rows that `work` computes from its bytes."""

    def process_partition(batches):
        for batch in slice_batches(batches):
            results = [
                work(text) for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(results)), [len(columns[0]) for columns in results]
            )
            passthrough = batch.drop_columns("text").take(row_indices)
            yield [*passthrough.columns, *map(np.concatenate, zip(*results))]

    return map_partitions(
        rows, process_partition, _build_output_schema(rows, added_schema)
    )


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most `SLICE_BYTES` of `text`, excluding their last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        _, offsets, lengths = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        yield from map(batch.slice, offsets, lengths)


def _build_output_schema(rows: DataFrame, added_schema: str) -> StructType:
    return StructType([*rows.drop("text").schema, *StructType.fromDDL(added_schema)])


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library's sources once per application, as executors may not have it installed."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    path = join_path(new_folder_path(spark, "code"), f"{_PACKAGE}-tasks.zip")
    create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _iter_source_files(folder, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, join_path(path, entry.name))
        elif entry.name.endswith(".py"):
            yield join_path(path, entry.name), entry.read_bytes()
