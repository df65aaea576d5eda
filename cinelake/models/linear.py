"""Ridge regression on a movie's catalog attributes.

Genres and certificates are encoded with feature hashing, so the model has a fixed size and
handles unseen categories. It is fitted in a single pass over the data.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    ln,
    when,
)

from cinelake.functions.text import first_year
from cinelake.plans import catalog

FEATURE_COLUMNS = ("year", "certificate", "duration", "genre")

_NUM_HASH_FEATURES = 512
# L2 penalty strength in equivalent training movies, so it only matters for small catalogs.
_PENALTY_MOVIES = 20


def with_features(movies: DataFrame, numeric_features: Sequence[Column]) -> DataFrame:
    """Add a `features` vector built from a cleaned movie's attributes and `numeric_features`.

    Null numeric features are imputed with 0 and flagged by a per-feature missing indicator.
    """
    scaled_year = (clamp(first_year(col("year")), 1880, 2100) - 2000) / 10
    numeric_features = [
        scaled_year,
        ln(clamp(col("duration"), 1, 600)),
        *numeric_features,
    ]
    numeric_cols = {}
    for index, feature in enumerate(numeric_features):
        numeric_cols[f"_value_{index}"] = coalesce(feature.cast("double"), lit(0.0))
        numeric_cols[f"_missing_{index}"] = feature.isNull().cast("double")
    scalar_categories = array(
        concat_ws(" ", lit("first genre"), get("genre", 0)),
        concat_ws(" ", lit("certificate"), "certificate"),
    )
    categories = concat(coalesce(catalog.genre_set(), array()), scalar_categories)
    encoder = PipelineModel(
        [
            HashingTF(
                inputCol="_labels", outputCol="_slots", numFeatures=_NUM_HASH_FEATURES
            ),
            VectorAssembler(inputCols=[*numeric_cols, "_slots"], outputCol="features"),
        ]
    )
    encoded = encoder.transform(
        movies.withColumns({**numeric_cols, "_labels": categories})
    )
    return encoded.select(*movies.columns, "features")


def fit_ridge(examples: DataFrame, num_examples: int) -> LinearRegressionModel:
    """Fit a ridge regression of `label` on `features`. `num_examples` is the input row count."""
    ridge = LinearRegression(
        solver="normal", regParam=_PENALTY_MOVIES / num_examples, aggregationDepth=3
    )
    return ridge.fit(examples.select("features", "label"))


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp `value` to the range [`lower`, `upper`], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def valid_rating() -> Column:
    """Return the rating if it is in [1, 10], else null. The catalog also uses 0 for missing."""
    return when(col("rating").between(1, 10), col("rating"))
