"""Predict a movie's genre from its plot summary alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log,
    log1p,
    lower,
    split,
    struct,
    transform,
    upper,
    when,
)

from cinelake.filesystem import join_path
from cinelake.models.holdout import evaluate_hit_rate, select_training_movies
from cinelake.operators.joins import dimension_join
from cinelake.plans import catalog
from cinelake.scratch import materialize

# Jelinek-Mercer smoothing: the weight of a word's in-genre frequency versus its overall frequency.
_OWN_SHARE = 0.3
# Sentinel word added to every movie. Its weights are the genre log priors.
_ANY_MOVIE = ""
# Weights are fixed-point integers, so their sum does not depend on summation order.
_WEIGHT_UNITS = 10**6


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes over the full description. A movie is a training example for each of its genres.

    `words` maps each `word` to its `weights` for the genres it occurs in. It grows with the
    catalog, so it is kept as a DataFrame and joined, without pruning any words or genres.
    """

    words: DataFrame

    COLUMNS = ("id", "genre", "description")
    ACTUAL = "genre"
    PREDICTED = "predicted_genre"

    @staticmethod
    def actual() -> Column:
        """Return the label: the genre list, or null if it fails validation."""
        return when(catalog.has_valid_genre(), col("genre"))

    @staticmethod
    def fallback() -> Column:
        """Return the default prediction for when there is no training data."""
        return lit(None).cast("string")

    @classmethod
    def train(cls, movies: DataFrame) -> "GenreModel":
        """Train on cleaned movies with valid genres, excluding the holdout set."""
        training = select_training_movies(movies, cls.actual()).withColumn(
            "genres", catalog.genre_set()
        )
        occurrences = training.select("genres", _explode_words()).withColumn(
            "genre", explode("genres")
        )
        counts = materialize(occurrences.groupBy("word", "genre").count())
        genre_totals = materialize(
            counts.groupBy("genre").agg(F.sum("count").alias("in_genre"))
        )
        total_count = genre_totals.agg(F.sum("in_genre")).first()[0]

        def compute_weight(stats: Column) -> Column:
            lift = stats["count"] / stats["in_genre"] / col("overall_share")
            log_ratio = log1p(lift * _OWN_SHARE / (1 - _OWN_SHARE))
            weight = when(col("word") == _ANY_MOVIE, log(stats["count"])).otherwise(
                log_ratio
            )
            scaled_weight = (weight * _WEIGHT_UNITS).cast("long")
            return struct(stats["genre"].alias("genre"), scaled_weight.alias("weight"))

        word_stats = (
            dimension_join(counts, genre_totals, ["genre"])
            .groupBy("word")
            .agg(
                (F.sum("count") / total_count).alias("overall_share"),
                collect_list(struct("genre", "count", "in_genre")).alias("uses"),
            )
        )
        return cls(
            materialize(
                word_stats.select(
                    "word", transform("uses", compute_weight).alias("weights")
                )
            )
        )

    def predict(self, movies: DataFrame) -> DataFrame:
        """Add predictions to rows with a unique `id` and a `description`. Break ties by genre."""
        word_weights = dimension_join(
            movies.select("id", _explode_words()), self.words, ["word"]
        )
        by_movie_genre = word_weights.select("id", inline("weights")).groupBy(
            "id", "genre"
        )
        scores_by_movie = by_movie_genre.agg(F.sum("weight").alias("weight")).groupBy(
            "id"
        )
        return movies.join(
            scores_by_movie.agg(_top_weighted_genre().alias(self.PREDICTED)), "id"
        )

    def evaluate(self, scored: DataFrame) -> DataFrame:
        """Compute the holdout hit rate on `scored`, with the most frequent genre as baseline."""
        priors = self.words.filter(col("word") == _ANY_MOVIE).select(inline("weights"))
        return evaluate_hit_rate(
            scored,
            self.ACTUAL,
            self.PREDICTED,
            priors.agg(_top_weighted_genre()).first()[0],
        )

    def save(self, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        self.words.write.mode("overwrite").parquet(join_path(path, "words"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GenreModel":
        """Load a model written by `save`."""
        return cls(spark.read.parquet(join_path(path, "words")))


def _explode_words() -> Column:
    """Explode the description into one row per distinct `word`, including the sentinel."""
    # Uppercasing first also case-folds letters such as 'ß' to match their uppercase spelling.
    text = lower(upper(coalesce("description", lit(""))))
    words = array_append(split(text, r"[^\p{L}\p{M}\p{N}]+"), _ANY_MOVIE)
    return explode(array_distinct(words)).alias("word")


def _top_weighted_genre() -> Column:
    return F.min(struct(-col("weight"), "genre"))["genre"]
