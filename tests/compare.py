"""Helpers for comparing Spark results with expected rows and the library's reference SQL."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.queries import statements


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *[
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            ]
        )
    )


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run DuckDB SQL on the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: Path | str
) -> None:
    """Assert that `result` has the same columns and rows as the reference SQL for `query_name`."""
    expected = run_sql(data_dir, statements.build_statement(query_name))
    assert expected.num_rows > 0, "the tables do not exercise this query"
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `df.explain()`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def bytes_scanned(df: DataFrame) -> int:
    """Return the total size in bytes of the input files of `df`."""
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b and type(a) is type(b)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]
