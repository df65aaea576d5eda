"""Train and save a model, score the catalog with it and report evaluation metrics."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from cinelake.filesystem import join_path
from cinelake.models.forecast import evaluate_forecast, forecast_votes
from cinelake.models.genre import GenreModel
from cinelake.models.holdout import NothingToLearnError, held_out
from cinelake.models.income import IncomeModel
from cinelake.models.rating import RatingModel
from cinelake.models.segments import segment_centres, segment_movies
from cinelake.plans import catalog
from cinelake.scratch import materialize
from cinelake.sinks.result_tables import FolderTables

Model = IncomeModel | RatingModel | GenreModel
MODELS: dict[str, type[Model]] = {
    "income": IncomeModel,
    "rating": RatingModel,
    "genre": GenreModel,
}

logger = logging.getLogger(__name__)


def train_and_score(
    model_cls: type[Model], raw_df: DataFrame, output_dir: str
) -> DataFrame:
    """Train a model and write `model`, `predictions` and `evaluation` under `output_dir`.

    Returns the predictions: one row per cleaned movie id, with the actual and predicted values.
    """
    tables = FolderTables(output_dir)
    movies = _prepare_movies(model_cls, raw_df)
    columns = [
        "id",
        held_out().alias("held_out"),
        model_cls.actual().alias(model_cls.ACTUAL),
    ]
    try:
        model = model_cls.train(movies)
    except NothingToLearnError:
        logger.warning(
            "%s has no movies to learn from; no model was saved.", model_cls.__name__
        )
        fallback_df = movies.select(
            *columns, model_cls.fallback().alias(model_cls.PREDICTED)
        )
        return tables.replace("predictions", fallback_df)

    model.save(join_path(output_dir, "model"))
    predictions = tables.replace(
        "predictions", model.predict(movies).select(*columns, model_cls.PREDICTED)
    )
    evaluation = tables.replace("evaluation", model.evaluate(predictions))
    logger.info("Trained %s: %s", model_cls.__name__, evaluation.first().asDict())
    return predictions


def score(model_cls: type[Model], raw_df: DataFrame, artifact_dir: str) -> DataFrame:
    """Return each cleaned movie's `id` and prediction, using the model saved in `artifact_dir`."""
    model = model_cls.load(raw_df.sparkSession, join_path(artifact_dir, "model"))
    return model.predict(_prepare_movies(model_cls, raw_df)).select(
        "id", model_cls.PREDICTED
    )


def build_segments(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write `movie_segments` and `segment_centres` under `output_dir`, and return the segments."""
    tables = FolderTables(output_dir)
    segments = tables.replace("movie_segments", segment_movies(catalog.clean(raw_df)))
    tables.replace("segment_centres", segment_centres(segments))
    return segments


def build_forecast(messages: DataFrame, start_date: date, output_dir: str) -> DataFrame:
    """Write `vote_forecast` and its `evaluation` under `output_dir`, and return the forecast."""
    tables = FolderTables(output_dir)
    forecast = tables.replace("vote_forecast", forecast_votes(messages, start_date))
    evaluation = tables.replace("evaluation", evaluate_forecast(forecast))
    logger.info(
        "Forecast the votes from %s: %s", start_date, evaluation.first().asDict()
    )
    return forecast


def _prepare_movies(model_cls: type[Model], raw_df: DataFrame) -> DataFrame:
    return materialize(
        catalog.deduplicate_by_id(catalog.clean(raw_df), model_cls.COLUMNS)
    )
