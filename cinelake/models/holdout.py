"""Train/holdout split of the movies, and model evaluation on the holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, avg, col, count, lit, right, sqrt


class NothingToLearnError(ValueError):
    """No movie outside the held-out ones has the value that is to be predicted."""


def held_out() -> Column:
    """Flag about 20% of movies as holdout, based on id so that the split is deterministic."""
    return right("id", lit(1)).isin("0", "5")


def select_training_movies(movies: DataFrame, label: Column) -> DataFrame:
    """Return the labelled movies outside the holdout set, with a `label` column added."""
    training = movies.filter(~held_out() & label.isNotNull()).withColumn("label", label)
    if training.isEmpty():
        raise NothingToLearnError(NothingToLearnError.__doc__)
    return training


def evaluate_rmse(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Compute the holdout RMSE of the model and of a baseline that predicts the training mean."""
    mean = scored.filter(~held_out()).agg(avg(label_col)).first()[0]

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((col(label_col) - prediction) ** 2))

    return _build_evaluation_report(
        scored, label_col, "rmse", rmse(col(prediction_col)), rmse(lit(mean))
    )


def evaluate_hit_rate(
    scored: DataFrame, label_col: str, prediction_col: str, baseline: str
) -> DataFrame:
    """Compute the holdout hit rate of the model and of the constant prediction `baseline`.

    A prediction is a hit if the array in `label_col` contains it.
    """

    def hit_rate(prediction: Column) -> Column:
        return avg(array_contains(label_col, prediction).cast("double"))

    rates = hit_rate(col(prediction_col)), hit_rate(lit(baseline))
    return _build_evaluation_report(scored, label_col, "hit_rate", *rates)


def _build_evaluation_report(
    scored: DataFrame,
    label_col: str,
    metric: str,
    model_score: Column,
    baseline_score: Column,
) -> DataFrame:
    return scored.filter(held_out() & col(label_col).isNotNull()).agg(
        lit(metric).alias("metric"),
        count("*").alias("held_out_movies"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )
