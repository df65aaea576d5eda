"""Builders for test input rows. All movies, people and messages are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelake.schemas import CATALOG_COLUMNS
from cinelake.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 2, 22, tzinfo=timezone.utc)


def timestamp_at(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def make_movie(id="tt1", **overrides) -> dict:
    """Build a raw catalog row that passes cleaning unless `overrides` make it invalid."""
    return {
        "id": id,
        "name": "A Title",
        "year": "(2019)",
        "rating": 7.5,
        "certificate": "PG",
        "duration": "95 min",
        "genre": "Drama",
        "votes": 100,
        "gross_income": "1,000",
        "directors_id": "nm1",
        "directors_name": "Ann Lee",
        "stars_id": "nm2,nm3",
        "stars_name": "Bo Ek, Cy Oz",
        "description": "A plot.",
        **overrides,
    }


def to_csv_line(values) -> str:
    """Serialize values as one CSV record with minimal quoting."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if set(field) & set(',"\r\n') else field
        for field in fields
    )


def make_csv_records(file_name: str, *rows: dict | str) -> list[dict]:
    """Build one CSV file's records: a header followed by `rows` (movie dicts or raw CSV text)."""
    lines = [row if isinstance(row, str) else to_csv_line(row.values()) for row in rows]
    return [
        {
            "file_name": file_name,
            "record_no": record_no,
            "delivered_at": BASE_TIME,
            "csv_text": text,
        }
        for record_no, text in enumerate(
            [to_csv_line(CATALOG_COLUMNS), *lines], start=1
        )
    ]


def make_message(
    offset: int, value: dict | str | None, key: str | None = "k", sent_at=BASE_TIME
) -> dict:
    text = json.dumps(value) if isinstance(value, dict) else value
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "key": None if key is None else key.encode(),
        "value": None if text is None else text.encode(),
    }


def make_response(
    fetch_id: int, body: dict | str | None, status: int | None = 200, **columns
) -> dict:
    """Build a page response row, or a credits response row if `movie_id` is given."""
    text = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    defaults = {"page": 1, "attempt": 1, "fetched_at": BASE_TIME}
    return {"fetch_id": fetch_id, "status": status, "body": text, **defaults, **columns}


def create_df(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples. `schema` may also be DDL or an input table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def append_parquet_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet part file to an input table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), path)


def _to_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
