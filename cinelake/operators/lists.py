"""Helpers to explode array columns, or serialize them for sinks that have no array type."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrays_zip, inline, posexplode, to_json
from pyspark.sql.types import ArrayType


def explode_parallel_arrays(df: DataFrame, **arrays: Column) -> DataFrame:
    """Explode parallel arrays into one row per position, with one new column per array.

    Shorter arrays are padded with nulls. A row is dropped if any of its arrays is null.
    """
    zipped = arrays_zip(*[array_col.alias(name) for name, array_col in arrays.items()])
    return df.select("*", inline(zipped))


def explode_with_position(
    df: DataFrame, array_col: Column, output_col: str
) -> DataFrame:
    """Return one row per array element, with its value in `output_col` and a 1-based `position`."""
    exploded = df.select("*", posexplode(array_col).alias("position", output_col))
    return exploded.withColumn("position", F.col("position") + 1)


def arrays_to_strings(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    return _convert_array_columns(
        df, lambda col: array_join(col.cast("array<string>"), ",")
    )


def arrays_to_json(df: DataFrame) -> DataFrame:
    """Serialize every array column to a JSON string. Null arrays stay null."""
    return _convert_array_columns(df, to_json)


def _convert_array_columns(
    df: DataFrame, convert: Callable[[Column], Column]
) -> DataFrame:
    array_cols = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: convert(F.col(name)) for name in array_cols})
