"""TF-IDF keyword extraction from plot summaries."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    split,
)

from cinelake.functions.ratings import score_sort_key
from cinelake.operators.joins import dimension_join
from cinelake.operators.ranking import top_k_per_group
from cinelake.plans import catalog
from cinelake.scratch import materialize
from cinelake.session import default_parallelism

# Counting and ranking holds one row per word, which takes many times the space of the compressed
# text that Spark would use to size partitions.
WORDS_PER_TASK = 500_000

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]++"


def plot_keywords(movies: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` words by TF-IDF for each distinct cleaned movie, breaking ties by word."""
    plots = materialize(_tokenize_plots(movies)).filter(col("length") > 0)
    num_documents, total_words = plots.agg(count("*"), F.sum("length")).first()
    words = split("words", " ")
    doc_frequencies = materialize(
        plots.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("movies"))
    )
    min_partitions = math.ceil((total_words or 0) / WORDS_PER_TASK)
    num_partitions = max(min_partitions, default_parallelism(movies.sparkSession))
    term_frequencies = (
        plots.repartition(num_partitions, "id")
        .select("id", explode(words).alias("word"))
        .groupBy("id", "word")
        .agg(count("*").alias("occurrences"))
    )
    tfidf = col("occurrences") * log(num_documents / col("movies"))
    scored = dimension_join(term_frequencies, doc_frequencies, ["word"]).withColumn(
        "score", tfidf
    )
    # A large vocabulary is shuffle-joined on word. After a broadcast join, Spark skips this shuffle.
    by_movie = scored.repartition(num_partitions, "id")
    top_words = top_k_per_group(
        by_movie, ["id"], [score_sort_key(col("score")).desc(), "word"], k
    )
    return top_words.select("id", "place", "word", "occurrences", "movies", "score")


def _tokenize_plots(movies: DataFrame) -> DataFrame:
    """Tokenize each distinct movie's plot into space-separated `words` and a count, `length`."""
    words = regexp_extract_all(lower("description"), lit(_WORD_PATTERN), 0)
    plots = catalog.deduplicate_by_id(movies, ["id", "description"]).select(
        "id", words.alias("words")
    )
    # Store words as a string: arrays compress so well that one task would read far too many words.
    text = array_join("words", " ")
    return plots.select("id", text.alias("words"), size("words").alias("length"))
