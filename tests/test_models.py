"""Test that models beat their baselines on held-out movies without data leakage."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cinelake.jobs import training
from cinelake.models.forecast import forecast_votes
from cinelake.queries import learning, statements
from cinelake.sources.tables import read_table, table_path
from tests.builders import timestamp_at, create_df, make_message, make_movie
from tests.compare import assert_same_rows, collect_rows, run_sql

# Maps each model to its raw target column and a value to overwrite it with.
TARGETS = {
    "income": ("gross_income", "9e11"),
    "rating": ("rating", 1.0),
    "genre": ("genre", "Zzz"),
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory) -> dict[str, tuple]:
    """Train each model on the sample catalog and return its directory and predictions."""
    raw_df = read_table(spark, sample_dir, "movies_raw")
    results = {}
    for name, model_spec in training.MODELS.items():
        model_dir = str(tmp_path_factory.mktemp(name))
        results[name] = model_dir, collect_rows(
            training.train_and_score(model_spec, raw_df, model_dir)
        )
    return results


def read_evaluation_metrics(spark, model_dir: str) -> tuple[float, float]:
    return tuple(
        spark.read.parquet(f"{model_dir}/evaluation")
        .select("model", "baseline")
        .first()
    )


@pytest.mark.parametrize("name, most", [("income", 0.8), ("rating", 0.9)])
def test_held_out_rmse_beats_baseline(spark, trained, name, most):
    model_dir, rows = trained[name]
    labelled = np.array([row[1:] for row in rows if row[2] is not None])
    held_out = labelled[:, 0] == 1
    actual = labelled[:, 1]
    predicted = labelled[:, 2]
    rmse = np.sqrt(np.mean((actual - predicted)[held_out] ** 2))
    baseline = np.sqrt(np.mean((actual[held_out] - actual[~held_out].mean()) ** 2))
    assert rmse <= most * baseline
    assert read_evaluation_metrics(spark, model_dir) == pytest.approx((rmse, baseline))


def test_held_out_genre_hit_rate_beats_baseline(spark, trained):
    model_dir, rows = trained["genre"]
    train_counts = Counter(
        g for _, held_out, genres, _ in rows if not held_out for g in set(genres or [])
    )
    test_rows = [
        (genres, prediction)
        for _, held_out, genres, prediction in rows
        if held_out and genres
    ]
    hit_rate = np.mean([prediction in genres for genres, prediction in test_rows])
    baseline = np.mean(
        [train_counts.most_common(1)[0][0] in genres for genres, _ in test_rows]
    )
    assert hit_rate >= baseline + 0.2
    assert read_evaluation_metrics(spark, model_dir) == pytest.approx(
        (hit_rate, baseline)
    )
    assert {row[3] for row in rows} <= train_counts.keys() - {""}


def test_genre_model_learns_all_labels_and_full_vocabulary(spark, tmp_path):
    """Each of 400 genres has 200 common words and one rare word that is enough to identify it."""
    movies = []
    for genre in range(400):
        common_words = " ".join(f"w{genre}x{i}" for i in range(200))
        plots = {
            1: f"a clue{genre} {common_words}",
            2: f"a {common_words}",
            5: f"a clue{genre}",
        }
        movies += [
            make_movie(f"tt{genre}{n}", genre=f"G{genre}", description=plots[n])
            for n in plots
        ]
    raw_df = create_df(spark, movies, "movies_raw")
    training.train_and_score(training.MODELS["genre"], raw_df, str(tmp_path))
    assert read_evaluation_metrics(spark, str(tmp_path)) == (1.0, 1 / 400)


@pytest.mark.parametrize("name", training.MODELS)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, sample_dir, trained, tmp_path, name
):
    column, value = TARGETS[name]
    rows = pq.read_table(table_path(sample_dir, "movies_raw")).to_pylist()
    id_counts = Counter(row["id"] for row in rows)
    for row in rows:
        if id_counts[row["id"]] == 1 and row["id"].endswith(("0", "5")):
            row[column] = value
    raw_df = create_df(spark, rows, "movies_raw")
    retrained_rows = collect_rows(
        training.train_and_score(training.MODELS[name], raw_df, str(tmp_path))
    )
    assert_same_rows(
        [row[::3] for row in retrained_rows], [row[::3] for row in trained[name][1]]
    )


@pytest.mark.parametrize("name", training.MODELS)
def test_saved_model_scores_known_and_unseen_movies(spark, sample_dir, trained, name):
    model_dir, rows = trained[name]
    blank_movie = {"id": "tt-blank", "duration": "2147483647 min"}
    outlier_movie = make_movie(
        "tt-new", genre="Zzz", year="9999", votes=-1, directors_id="nm-new"
    )
    raw_df = read_table(spark, sample_dir, "movies_raw")
    extended_df = raw_df.union(
        create_df(spark, [blank_movie, outlier_movie], "movies_raw")
    )
    scores = dict(
        collect_rows(training.score(training.MODELS[name], extended_df, model_dir))
    )
    for prediction in (scores.pop("tt-blank"), scores.pop("tt-new")):
        assert prediction if name == "genre" else 1 <= prediction <= 10
    assert_same_rows(list(scores.items()), [row[::3] for row in rows])


def test_genre_prediction_ignores_description_case(spark, sample_dir, trained):
    model_dir, rows = trained["genre"]
    uppercased = [
        {**row, "description": row["description"] and row["description"].upper()}
        for row in pq.read_table(table_path(sample_dir, "movies_raw")).to_pylist()
    ]
    scores = training.score(
        training.MODELS["genre"], create_df(spark, uppercased, "movies_raw"), model_dir
    )
    assert_same_rows(scores, [row[::3] for row in rows])


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query, actual",
    [
        (
            learning.predict_gross_income,
            "CASE WHEN gross_income > 0 THEN log10(gross_income) END",
        ),
        (learning.predict_rating, "if(rating BETWEEN 1 AND 10, rating, NULL)"),
        (learning.predict_genres, "if(genre_is_sound, genre, NULL)"),
    ],
    ids=["income", "rating", "genre"],
)
def test_every_edge_case_movie_gets_a_prediction(spark, awkward_dir, query, actual):
    rows = collect_rows(query(spark, awkward_dir))
    expected_sql = statements.prepend_dependencies(
        f"SELECT id, id[-1] IN ('0', '5'), {actual} FROM distinct_rows"
    )
    assert_same_rows([row[:3] for row in rows], run_sql(awkward_dir, expected_sql))
    assert all(isinstance(row[3], str) or np.isfinite(row[3]) for row in rows)


@pytest.mark.parametrize(
    "name, answer", [("income", 3.0), ("rating", 7.5), ("genre", "Drama")]
)
def test_trains_on_single_movie(spark, tmp_path, name, answer):
    raw_df = create_df(
        spark, [make_movie("tt1", description=None), make_movie("tt5")], "movies_raw"
    )
    scored = training.train_and_score(training.MODELS[name], raw_df, str(tmp_path))
    assert_same_rows(
        [row[::3] for row in collect_rows(scored)], [("tt1", answer), ("tt5", answer)]
    )


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir, tmp_path):
    forecast = learning.forecast_vote_counts(spark, sample_dir, str(tmp_path))
    last_observed, actual, predicted = np.log1p(
        [row[2:] for row in collect_rows(forecast.dropna())]
    ).T
    errors = np.abs(predicted - actual).mean(), np.abs(last_observed - actual).mean()
    assert len(actual) >= 300 and errors[0] <= 0.6 * errors[1]
    assert read_evaluation_metrics(spark, str(tmp_path)) == pytest.approx(errors)

    messages = read_table(spark, sample_dir, "movie_messages")
    history_only = forecast_votes(
        messages.filter(messages.sent_at < timestamp_at(days=11)),
        timestamp_at(days=11).date(),
    )
    assert_same_rows(history_only.drop("actual_votes"), forecast.drop("actual_votes"))


def test_forecast_is_non_negative_and_needs_only_one_observation(spark):
    observations = [(1, 900, 0), (1, 1, 1), (2, 7, 1), (3, 5, 2)]
    rows = [
        make_message(
            n, {"id": movie_id, "vote_count": votes}, sent_at=timestamp_at(days=day)
        )
        for n, (movie_id, votes, day) in enumerate(observations)
    ]
    forecast = forecast_votes(
        create_df(spark, rows, "movie_messages"), timestamp_at(days=2).date()
    ).collect()
    assert sorted(row.movie_id for row in forecast) == [1, 1, 1, 2, 2, 2]
    assert all(row.predicted_votes >= 0 for row in forecast)


def test_segments_are_compact_and_converged(spark, sample_dir, tmp_path):
    rows = collect_rows(learning.movie_segments(spark, sample_dir, str(tmp_path)))
    z_scores_sql = ", ".join(
        f"({feature} - avg({feature}) OVER ()) / stddev_pop({feature}) OVER ()"
        for feature in ("rating", "ln(votes)", "ln(duration)")
    )
    expected_sql = f"SELECT id, {z_scores_sql} FROM distinct_rows WHERE rating IS NOT NULL AND votes > 0"
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(sample_dir, statements.prepend_dependencies(expected_sql)),
    )

    points = np.array([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(8))
    centres = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest == segments) >= 0.95
    assert ((points - centres[segments]) ** 2).sum() <= 0.4 * (points**2).sum()
    expected_centres = [
        (n, *centre, int(sum(segments == n)))
        for n, centre in enumerate(centres.tolist())
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/segment_centres"), expected_centres
    )


def test_identical_movies_form_one_segment_at_origin(spark, tmp_path):
    raw_df = create_df(
        spark, [make_movie(f"tt{i}", rating=0.1) for i in range(30)], "movies_raw"
    )
    segmented = training.build_segments(raw_df, str(tmp_path))
    assert collect_rows(segmented.drop("id").distinct()) == [(0.0, 0.0, 0.0, 0)]
