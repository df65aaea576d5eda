"""CSV reader and writer for lossless round trips.

Spark's defaults would trim values, split records at newlines and convert empty strings to null.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

# Multiline CSV files are not splittable, so cap each file at roughly one task's input.
_RECORDS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files with headers. Nulls are blank fields; empty strings are ""."""
    writer = df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by `write_csv`."""
    # Fields equal to nullValue are read as null, so use a sentinel that never occurs in the data.
    reader = spark.read.options(**_CSV_OPTIONS)
    return reader.csv(path, schema, multiLine=True, nullValue=uuid.uuid4().hex)


def overwrite_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV and read it back."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)
