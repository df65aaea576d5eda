"""Predict the base-10 logarithm of a movie's gross income."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log10, when

from cinelake.filesystem import join_path
from cinelake.models import linear
from cinelake.models.holdout import evaluate_rmse, select_training_movies


@dataclass(frozen=True)
class IncomeModel:
    """Ridge regression on a movie's vote count, rating, year, duration, genres and certificate."""

    regression: LinearRegressionModel

    COLUMNS = ("id", "rating", "votes", "gross_income", *linear.FEATURE_COLUMNS)
    ACTUAL = "log_gross"
    PREDICTED = "predicted_log_gross"

    @staticmethod
    def actual() -> Column:
        """Return the label: log10 of gross income, or null if unknown."""
        gross = col("gross_income")
        return when((gross > 0) & (gross < float("inf")), log10(gross))

    @staticmethod
    def fallback() -> Column:
        """Return the default prediction for when there is no training data."""
        return lit(0.0)

    @classmethod
    def train(cls, movies: DataFrame) -> "IncomeModel":
        """Train on cleaned movies with a known income, excluding the holdout set."""
        training = select_training_movies(movies, cls.actual())
        return cls(linear.fit_ridge(_with_features(training), training.count()))

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add predictions to cleaned movies."""
        scored = self.regression.transform(_with_features(movies))
        return scored.select(*movies.columns, col("prediction").alias(self.PREDICTED))

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Compute the holdout RMSE on `scored`, with the training mean as baseline."""
        return evaluate_rmse(scored, self.ACTUAL, self.PREDICTED)

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.regression.write().overwrite().save(join_path(path, "regression"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IncomeModel":
        """Load a model written by `save`."""
        return cls(
            LinearRegressionModel.read()
            .session(spark)
            .load(join_path(path, "regression"))
        )


def _with_features(movies: DataFrame) -> DataFrame:
    log_votes = when(col("votes") > 0, log10("votes"))
    return linear.with_features(movies, [log_votes, linear.valid_rating()])
