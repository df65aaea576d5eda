"""Prediction and clustering queries.

Movies marked `held_out` (about 20%) are excluded from training. The predictions, the model, and
its holdout error compared with a constant baseline are written to the `output` folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cinelake.jobs.training import build_forecast, build_segments, train_and_score
from cinelake.models.genre import GenreModel
from cinelake.models.income import IncomeModel
from cinelake.models.rating import RatingModel
from cinelake.operators.lists import arrays_to_strings
from cinelake.queries.common import resolve_output_path
from cinelake.sources.tables import read_table


def predict_gross_income(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict gross income for every distinct movie, so that missing values can be imputed.

    Incomes span many orders of magnitude, so both the actual and predicted values are base-10
    logarithms.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    return train_and_score(IncomeModel, raw, resolve_output_path(spark, output))


def predict_rating(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each distinct movie's rating from features available at release.

    Features come from its credited people's other movies and its year, duration, genres and
    certificate.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    return train_and_score(RatingModel, raw, resolve_output_path(spark, output))


def predict_genres(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a genre for each distinct movie from its plot summary, to repair invalid genre lists.

    `genre` is the movie's original list, or null if that list fails the genre check.
    """
    raw = read_table(spark, data_dir, "movies_raw")
    return arrays_to_strings(
        train_and_score(GenreModel, raw, resolve_output_path(spark, output))
    )


def movie_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster movies into eight segments by rating, vote count and duration.

    Returns each rated movie's standardised features and its `segment`. The `segment_centres` table
    describes the clusters.
    """
    return build_segments(
        read_table(spark, data_dir, "movies_raw"), resolve_output_path(spark, output)
    )


def forecast_vote_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_day: date = date(2024, 3, 4),
) -> DataFrame:
    """Forecast each feed movie's vote count for three days from `first_day`, using prior messages.

    Later messages only supply `actual_votes`, which is used to evaluate the forecast.
    """
    messages = read_table(spark, data_dir, "movie_messages")
    return build_forecast(messages, first_day, resolve_output_path(spark, output))
