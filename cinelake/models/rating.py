"""Predict a movie's rating before it has received any votes."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, lit, posexplode, size, when

from cinelake.filesystem import join_path
from cinelake.functions.ratings import PRIOR_RATING
from cinelake.models import linear
from cinelake.models.holdout import evaluate_rmse, select_training_movies
from cinelake.operators.joins import salted_join
from cinelake.plans import catalog
from cinelake.scratch import materialize

_ROLES = ("lead_director", "co_director", "star")
# Smooth each person's score with this many average-rated movies, so one hit cannot dominate it.
_PRIOR_MOVIES = 1


@dataclass(frozen=True)
class RatingModel:
    """Ridge regression on target-encoded directors and stars, plus the movie's catalog attributes.

    `records` holds each person's number of rated movies (`movies`) and their summed deviation from
    the mean rating (`lead`). It grows with the catalog, so it is kept as a DataFrame and joined
    rather than stored in the regression model.
    """

    records: DataFrame
    regression: LinearRegressionModel

    COLUMNS = ("id", "rating", "directors_id", "stars_id", *linear.FEATURE_COLUMNS)
    ACTUAL = "rating"
    PREDICTED = "predicted_rating"

    @staticmethod
    def actual() -> Column:
        """Return the label: the rating, or null if unknown."""
        return linear.valid_rating()

    @staticmethod
    def fallback() -> Column:
        """Return the default prediction for when there is no training data."""
        return lit(PRIOR_RATING)

    @classmethod
    def train(cls, movies: DataFrame) -> "RatingModel":
        """Train on cleaned, rated movies, excluding the holdout set. Ids must be unique."""
        training = select_training_movies(movies, cls.actual())
        num_examples, mean_rating = training.agg(count("*"), avg("label")).first()
        roles = _explode_roles(training, (col("label") - mean_rating).alias("own_lead"))
        person_stats = materialize(
            roles.groupBy("directs", "person_id").agg(
                count("*").alias("movies"), F.sum("own_lead").alias("lead")
            )
        )
        # Leave-one-out encoding: exclude each movie's own rating, as for an unseen movie.
        person_score = (col("lead") - col("own_lead")) / (
            col("movies") - 1 + _PRIOR_MOVIES
        )
        examples = materialize(
            _with_role_averages(training, roles, person_stats, person_score)
        )
        return cls(
            person_stats, linear.fit_ridge(_with_features(examples), num_examples)
        )

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add predictions, clamped to [1, 10], to cleaned movies with unique ids."""
        person_score = col("lead") / (col("movies") + _PRIOR_MOVIES)
        inputs = _with_features(
            _with_role_averages(
                movies, _explode_roles(movies), self.records, person_score
            )
        )
        prediction = linear.clamp(col("prediction"), 1.0, 10.0).alias(self.PREDICTED)
        return self.regression.transform(inputs).select(*movies.columns, prediction)

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Compute the holdout RMSE on `scored`, with the training mean as baseline."""
        return evaluate_rmse(scored, self.ACTUAL, self.PREDICTED)

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.records.write.mode("overwrite").parquet(join_path(path, "records"))
        self.regression.write().overwrite().save(join_path(path, "regression"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load a model written by `save`."""
        regression = (
            LinearRegressionModel.read()
            .session(spark)
            .load(join_path(path, "regression"))
        )
        return cls(spark.read.parquet(join_path(path, "records")), regression)


def _explode_roles(movies: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode movies into one row per credit, with `id`, `person_id`, `role` and `directs`."""
    directors = catalog.director_set()
    people = movies.select(
        "id",
        *extra_cols,
        size(directors).alias("directors"),
        concat(directors, catalog.star_set()).alias("people"),
    ).select("*", posexplode("people").alias("index", "person_id"))
    is_director = col("index") < col("directors")
    lead_director, co_director, star = _ROLES
    role = (
        when(~is_director, star)
        .when(col("index") == 0, lead_director)
        .otherwise(co_director)
    )
    return people.withColumns({"directs": is_director, "role": role})


def _with_role_averages(
    movies: DataFrame, roles: DataFrame, person_stats: DataFrame, person_score: Column
) -> DataFrame:
    """Add one column per role: the mean `person_score` of the movie's people in `person_stats`."""
    matched_roles = salted_join(
        roles, person_stats, ["directs", "person_id"], spread_by="id"
    )
    role_averages = matched_roles.groupBy("id").agg(
        *[avg(when(col("role") == role, person_score)).alias(role) for role in _ROLES]
    )
    return movies.join(role_averages, "id", "left")


def _with_features(movies: DataFrame) -> DataFrame:
    return linear.with_features(movies, [col(role) for role in _ROLES])
