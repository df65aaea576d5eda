"""Explicit schemas for the input tables and their JSON payloads."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def select_fields(schema: StructType, field_names: Iterable[str]) -> StructType:
    """Prune `schema` to the given fields so that a parser can skip the rest."""
    return StructType([schema[name] for name in field_names])


def to_ddl(schema: StructType) -> str:
    """Convert `schema` to a DDL string that more columns can be appended to."""
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


# Columns of a catalog export, in file order.
RAW_MOVIE_SCHEMA = build_schema(
    id=StringType(),
    name=StringType(),
    year=StringType(),
    rating=DoubleType(),
    certificate=StringType(),
    duration=StringType(),
    genre=StringType(),
    votes=IntegerType(),
    gross_income=StringType(),
    directors_id=StringType(),
    directors_name=StringType(),
    stars_id=StringType(),
    stars_name=StringType(),
    description=StringType(),
)
CATALOG_COLUMNS = tuple(RAW_MOVIE_SCHEMA.names)
CATALOG_STRING_SCHEMA = build_schema(**{name: StringType() for name in CATALOG_COLUMNS})

# Movie payload from the movie service, used in both pages and messages.
FEED_MOVIE_SCHEMA = build_schema(
    poster_path=StringType(),
    adult=BooleanType(),
    overview=StringType(),
    release_date=StringType(),
    genre_ids=ArrayType(LongType()),
    id=LongType(),
    original_title=StringType(),
    original_language=StringType(),
    title=StringType(),
    backdrop_path=StringType(),
    popularity=DoubleType(),
    vote_count=IntegerType(),
    video=BooleanType(),
    vote_average=DoubleType(),
)

# One element of the cast array in a credits response; `id` is the person id.
CAST_MEMBER_SCHEMA = build_schema(
    id=LongType(),
    adult=BooleanType(),
    gender=IntegerType(),
    known_for_department=StringType(),
    name=StringType(),
    original_name=StringType(),
    popularity=FloatType(),
    profile_path=StringType(),
    cast_id=IntegerType(),
    character=StringType(),
    credit_id=StringType(),
    order=IntegerType(),
)

GENRE_SCHEMA = build_schema(id=LongType(), name=StringType())

CSV_RECORD_SCHEMA = build_schema(
    file_name=StringType(),
    record_no=LongType(),
    delivered_at=TimestampType(),
    csv_text=StringType(),
)

MESSAGE_SCHEMA = build_schema(
    msg_offset=LongType(),
    sent_at=TimestampType(),
    key=BinaryType(),
    value=BinaryType(),
)

PAGE_RESPONSE_SCHEMA = build_schema(
    fetch_id=LongType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)

CREDIT_RESPONSE_SCHEMA = build_schema(
    fetch_id=LongType(),
    movie_id=LongType(),
    attempt=IntegerType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)
