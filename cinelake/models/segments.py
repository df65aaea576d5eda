"""Cluster movies into segments by rating, vote count and duration."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, ln, stddev_pop

from cinelake.plans import catalog
from cinelake.scratch import materialize

SEGMENTS = 8
AXES = ("z_rating", "z_votes", "z_duration")


def segment_movies(
    movies: DataFrame, num_segments: int = SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return the z-scores (`AXES`) and k-means `segment` of each cleaned, rated movie."""
    points = _standardise(
        materialize(
            catalog.deduplicate_by_id(movies, ["id", "rating", "duration", "votes"])
            .filter(col("rating").isNotNull() & (col("votes") > 0))
            .select("id", "rating", ln("votes"), ln("duration"))
            .toDF("id", *AXES)
        )
    )
    if points.isEmpty():
        return points.withColumn("segment", lit(0))
    vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
        points
    )
    # Once no centroid moves by 0.01 standard deviations, cluster assignments barely change.
    k_means = KMeans(
        k=num_segments, seed=seed, tol=0.01, maxIter=100, predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's centroid and movie count."""
    return segmented.groupBy("segment").agg(
        *[avg(axis).alias(axis) for axis in AXES], count("*").alias("movies")
    )


def _standardise(points: DataFrame) -> DataFrame:
    """Convert each `AXES` column to z-scores, or to 0 if the column has zero variance."""
    stats = points.agg(
        *[array(avg(axis), stddev_pop(axis)).alias(axis) for axis in AXES]
    ).first()
    return points.withColumns(
        {
            axis: (col(axis) - mean) / stddev if stddev else lit(0.0)
            for axis, (mean, stddev) in stats.asDict().items()
        }
    )
