"""Test that approximate queries match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from cinelake.queries import genres, service, statements, streams
from tests.builders import append_parquet_file, make_message, make_movie
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["largest sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def run_exact_query(data_dir, sql: str) -> list[tuple]:
    return collect_rows(run_sql(data_dir, statements.prepend_dependencies(sql)))


def assert_close_counts(estimated: dict, exact: dict) -> None:
    assert estimated.keys() == exact.keys()
    errors = [(abs(estimated[key] - count), count) for key, count in exact.items()]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def assert_quantiles(spark, data_dir) -> None:
    sql = "SELECT genre, list_sort(list(gross_income)) FROM genre_entries WHERE gross_income > 0"
    incomes = dict(run_exact_query(data_dir, f"{sql} GROUP BY genre"))
    rows = sorted(collect_rows(genres.approx_gross_quantiles(spark, data_dir)))
    percentiles = (25, 50, 75, 90, 99)
    assert [row[:2] for row in rows] == [
        (g, p) for g in sorted(incomes) for p in percentiles
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for genre, percentile, count, income in rows:
        values = incomes[genre]
        assert count == len(values) and income in values
        assert bisect_left(values, income) <= (percentile + 1) / 100 * count
        assert bisect_right(values, income) >= (percentile - 1) / 100 * count


def assert_frequent_movies(spark, data_dir) -> None:
    counts = Counter(
        dict(
            run_exact_query(
                data_dir, "SELECT id, count(id) FROM feed_movies GROUP BY id"
            )
        )
    )
    rows = collect_rows(service.approx_frequent_movies(spark, data_dir))
    total = counts.total()
    assert len(dict(rows)) == len(rows)
    assert {
        movie_id for movie_id in counts if counts[movie_id] >= 0.005 * total
    } <= set(dict(rows))
    for movie_id, estimate in rows:
        assert counts[movie_id] >= 0.004 * total
        assert abs(estimate - counts[movie_id]) <= 0.001 * total


def assert_daily_movies(result_df, data_dir) -> None:
    exact = run_exact_query(
        data_dir,
        "SELECT sent_at::DATE, original_language, count(*), count(DISTINCT id) "
        "FROM feed_movies WHERE id IS NOT NULL GROUP BY 1, 2",
    )
    assert_close_counts(
        *[
            {row[:3]: row[3] for row in rows}
            for rows in (collect_rows(result_df), exact)
        ]
    )


def test_gross_quantiles(spark, data_dir):
    assert_quantiles(spark, data_dir)


def test_gross_quantiles_when_input_exceeds_sketch_capacity(spark, tmp_path):
    for file_index in range(4):
        incomes = range(file_index + 1, 120_000, 4)
        append_parquet_file(
            tmp_path,
            "movies_raw",
            [make_movie(gross_income=str(n**2)) for n in incomes],
        )
    assert_quantiles(spark, str(tmp_path))


def test_people_per_genre(spark, data_dir):
    exact = run_exact_query(
        data_dir,
        """
        SELECT g, d, count(DISTINCT p)
        FROM described_rows, unnest(genres) a(g), unnest(directors || stars) b(p),
             unnest(['all', coalesce(printf('%03d0', first_year // 10), 'unknown')]) c(d)
        WHERE genre_is_sound
        GROUP BY 1, 2
        """,
    )
    estimated = collect_rows(genres.approx_people_per_genre(spark, data_dir))
    assert_close_counts(
        *[{row[:2]: row[2] for row in rows} for rows in (estimated, exact)]
    )


def test_frequent_movies(spark, data_dir):
    assert_frequent_movies(spark, data_dir)


def test_frequent_movies_at_thresholds_followed_by_long_tail(spark, tmp_path):
    ids = [-1] * 1500 + [-2] * 1199 + list(range(300_000 - 2699))
    append_parquet_file(
        tmp_path,
        "movie_messages",
        [make_message(n, f'{{"id":{i}}}') for n, i in enumerate(ids)],
    )
    assert_frequent_movies(spark, str(tmp_path))


def test_daily_movies(spark, data_dir):
    assert_daily_movies(streams.stream_approx_daily_movies(spark, data_dir), data_dir)


def test_daily_movies_are_not_double_counted_after_restart(spark, tmp_path):
    rng = Random(1)
    for start in range(0, 60_000, 20_000):
        offsets = range(start, start + 20_000)
        rows = [
            make_message(offset, {"id": rng.randrange(25_000)}) for offset in offsets
        ]
        append_parquet_file(tmp_path, "movie_messages", rows)
        result_df = streams.stream_approx_daily_movies(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        assert_daily_movies(result_df, tmp_path)
