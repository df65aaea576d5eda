"""Test correlation edge cases and intermediate row counts. All movies here are synthetic."""

from math import inf, nan, sqrt
from random import Random

import pytest

from cinelake.plans import catalog, correlations
from cinelake.queries.genres import catalog_correlations
from tests.builders import append_parquet_file, create_df, make_movie
from tests.compare import assert_matches_sql


@pytest.mark.usefixtures("as_if_large")
def test_ranks_use_pairwise_complete_observations(spark, tmp_path):
    choice = Random(1).choice
    rows = [
        make_movie(
            choice([f"tt{n}", f"tt{n}", f"tt{n // 2}", None]),
            genre=choice(
                ["Drama", "Drama, War", "War,,War", f"Rare{n % 40}", "junk", "", None]
            ),
            duration=choice(["90 min", "90 min", f"{n % 50} min", None]),
            gross_income=choice([f"{n * 37 % 101}", "500", "0", "unknown", None]),
            rating=choice([n % 9 + 0.5, n % 4 + 0.5, 7.5, 0.0, -1.0, nan, inf, None]),
            votes=choice([n, n % 7, 5, -3, None]),
        )
        for n in range(900)
    ]
    append_parquet_file(tmp_path, "movies_raw", rows)
    append_parquet_file(tmp_path, "movies_raw", rows[::3])
    result_df = catalog_correlations(spark, str(tmp_path))
    assert_matches_sql(result_df, "catalog_correlations", tmp_path)


@pytest.mark.parametrize(
    "rows", [[], [make_movie(rating=None, votes=0, gross_income=None)]]
)
def test_returns_no_rows_without_complete_measure_pairs(spark, rows):
    assert correlations.compute_correlations(
        catalog.clean(create_df(spark, rows, "movies_raw"))
    ).isEmpty()


def test_spearman_retains_precision_with_heavily_tied_ranks(spark):
    num_rows = 500_001
    template_df = catalog.clean(
        create_df(spark, [make_movie(gross_income=None)], "movies_raw")
    )
    measures_df = spark.range(num_rows).selectExpr(
        "concat('tt', id) AS id",
        "if(id < 1, 2, 1) AS votes",
        "if(id < 2, 2, 1) AS duration",
    )
    movies_df = measures_df.crossJoin(template_df.drop(*measures_df.columns))
    actual = (
        correlations.compute_correlations(movies_df).dropna(subset="spearman").collect()
    )
    expected = sqrt((num_rows - 2) / (2 * (num_rows - 1)))
    assert [row.spearman for row in actual] == pytest.approx([expected] * 2, abs=1e-12)


def test_ranking_and_joins_are_not_repeated_per_measure_pair(spark, monkeypatch):
    # These keys are patched by name and must match the functions imported by `correlations`.
    row_counts = {"with_preceding": 0, "salted_join": 0}

    def make_spy(name):
        operator = getattr(correlations, name)

        def spy(df, *args, **kwargs):
            row_counts[name] += df.count()
            return operator(df, *args, **kwargs)

        return spy

    for name in row_counts:
        monkeypatch.setattr(correlations, name, make_spy(name))
    rows = [
        make_movie(
            f"tt{n}", duration=f"{n} min", gross_income=str(n), rating=n / 4, votes=n
        )
        for n in range(1, 41)
    ]
    result_df = correlations.compute_correlations(
        catalog.clean(create_df(spark, rows, "movies_raw"))
    )
    assert [row.spearman for row in result_df.collect()] == pytest.approx([1.0] * 12)
    num_memberships = 2 * len(rows)
    assert (
        row_counts["with_preceding"] <= 4 * num_memberships
        and row_counts["salted_join"] <= 3 * num_memberships
    )
