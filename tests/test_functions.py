"""Test column functions on edge-case inputs. The malformed text is synthetic."""

import csv
import io
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from cinelake.functions import instants, ratings, text
from cinelake.functions.json_text import parse_json_object
from cinelake.schemas import FEED_MOVIE_SCHEMA, select_fields
from tests.builders import create_df
from tests.compare import collect_rows


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for result, in collect_rows(df.select(column_fn(col("value"))))]


def assert_maps(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_parse_number_with_unit_requires_exact_format(spark):
    valid = {"120 min": 120, "095 min": 95, "0 min": 0, "2147483647 min": 2**31 - 1}
    invalid = [
        "120min",
        "120  min",
        " 90 min",
        "90 mins",
        "1,200 min",
        "90 min\n",
        "９５ min",
        None,
    ]
    cases = {**valid, **dict.fromkeys(invalid), "2147483648 min": None}
    assert_maps(spark, lambda value: text.parse_number_with_unit(value, "min"), cases)


def test_grouped_number_accepts_only_decimal_notation(spark):
    valid = {"1,234,567": 1234567.0, " -1,0.5 ": -10.5, "+.5e2": 50.0, "5.": 5.0}
    invalid = [
        "$1.2M",
        "",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "\t5",
        "1 0",
        None,
    ]
    assert_maps(spark, text.grouped_number, {**valid, **dict.fromkeys(invalid)})


def test_whole_number_accepts_only_32_bit_integers(spark):
    invalid = ["1,234", "1234.0", " 5", "2147483648", "", "-"]
    cases = {"+5": 5, "007": 7, "-2147483648": -(2**31), **dict.fromkeys(invalid)}
    assert_maps(spark, text.whole_number, cases)


def test_first_year_extracts_first_four_digits(spark):
    cases = {
        "(II) (2019)": 2019,
        "(2006–2009)": 2006,
        "123456": 1234,
        "(III)": None,
        "99": None,
    }
    assert_maps(spark, text.first_year, cases)


def test_comma_lists_keep_empty_entries(spark):
    cases = {" Sci Fi,,\tA ": ["SciFi", "", "\tA"], "": [""], None: None}
    assert_maps(spark, text.comma_list, cases)
    assert_maps(
        spark, text.trimmed_comma_list, {" Ann Lee , ,\tBo": ["Ann Lee", "", "\tBo"]}
    )


def test_fingerprint_distinguishes_long_texts_differing_in_last_character(spark):
    texts = ["", " ", "x" * 31, "x" * 32, "x" * 50_000 + "a", "x" * 50_000 + "b"]
    fingerprints = evaluate(spark, text.fingerprint, texts)
    assert len(set(fingerprints)) == len(texts)
    assert max(map(len, fingerprints)) == 32


def test_json_fields_with_mismatched_types_are_null(spark):
    schema = select_fields(FEED_MOVIE_SCHEMA, ["vote_count", "popularity", "title"])
    cases = {
        '{"vote_count": 5, "popularity": 3, "title": 1917, "x": [{}]}': (
            5,
            3.0,
            "1917",
        ),
        '{"vote_count": 5.0, "popularity": "NaN", "title": "\\u00e9"}': (
            None,
            None,
            "é",
        ),
        '{"vote_count": "5", "popularity": [1], "title": true}': (None, None, "true"),
        ' {"vote_count": 3000000000, "popularity": 1.5}\n': (None, 1.5, None),
        '{"title": 12345678.5, "popularity": 1e2}': (None, 100.0, "12345678.5"),
        '{"x": "\\"title\\": 1.0,", "title" : -1.10E+400 }': (None, None, "-1.10E+400"),
        "{}": (None, None, None),
    }
    expected = {
        payload: dict(zip(schema.names, fields)) for payload, fields in cases.items()
    }
    assert_maps(spark, lambda value: parse_json_object(value, schema), expected)


def test_parse_json_object_requires_single_well_formed_object(spark):
    schema = select_fields(FEED_MOVIE_SCHEMA, ["id", "genre_ids"])
    malformed = [
        None,
        "",
        "null",
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        '{"id": 1,}',
        "{'id': 1}",
        '{"id": 1} x',
        '{"id": 1}]}',
        '{"id": 1},{"id": 2}',
        '{"id": 1, "genre_ids": [1 2]}',
        '{"id": NaN}',
        '{"id": 1}], "crew": [{"id": 2}',
        '{"id": 1}, {"id": 2}], "crew": [{"id": 3}',
        '{"id":1,"vote_count":5},{"_end_of_text":true}]} junk',
    ]
    assert_maps(
        spark, lambda value: parse_json_object(value, schema), dict.fromkeys(malformed)
    )


def test_parse_json_object_returns_null_for_invalid_utf8(spark):
    payload = lit(b'{"id": 1, "title": "\xff"}').cast("string")
    assert (
        spark.range(1)
        .select(parse_json_object(payload, select_fields(FEED_MOVIE_SCHEMA, ["id"])))
        .first()[0]
        is None
    )


def test_date_and_hour_truncation_use_utc(spark):
    before_midnight = datetime(2024, 2, 28, 23, 59, 59, 999_999, timezone.utc)
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    date_cases = {before_midnight: date(2024, 2, 28), before_epoch: date(1969, 12, 31)}
    hour_cases = {
        before_midnight: datetime(2024, 2, 28, 23),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_maps(spark, instants.utc_date, date_cases, "timestamp")
    assert_maps(
        spark,
        lambda ts: instants.period_start(ts, timedelta(hours=1)),
        hour_cases,
        "timestamp",
    )


def test_weighted_rating_avoids_overflow_and_division_by_zero(spark):
    votes = [0, 250, 2**31 - 1, -250, None]
    scores = evaluate(
        spark, lambda count: ratings.weighted_rating(lit(9.0), count), votes, "int"
    )
    assert scores == [7.0, 8.0, pytest.approx(9.0), None, None]
