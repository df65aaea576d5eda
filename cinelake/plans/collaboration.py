"""Collaboration graph of directors and stars who share a movie. Inputs are cleaned movies."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from cinelake.operators.graph.components import connected_components
from cinelake.operators.graph.distances import distances_from, explode_memberships
from cinelake.operators.graph.network import build_network
from cinelake.operators.graph.pagerank import pagerank
from cinelake.operators.ranking import top_k
from cinelake.operators.similarity.nearest import find_nearest_neighbors
from cinelake.operators.similarity.search import SearchConfig
from cinelake.plans import catalog
from cinelake.scratch import materialize

DEFAULT_SEARCH_CONFIG = SearchConfig(
    partners=5, min_shared=2, min_similarity=Fraction(1, 2)
)


def find_collaboration_groups(movies: DataFrame) -> DataFrame:
    """Return the id and size of each person's connected component in the collaboration graph."""
    components = connected_components(_get_people_per_movie(movies))
    return components.select("node", "component", "component_size").toDF(
        "person_id", "group_id", "group_size"
    )


def compute_influence(movies: DataFrame) -> DataFrame:
    """Compute each person's collaborator count and PageRank (accurate to within 0.5%)."""
    ranks = pagerank(build_network(materialize(_get_people_per_movie(movies))))
    return ranks.toDF("person_id", "partners", "influence")


def compute_degrees_of_separation(movies: DataFrame) -> DataFrame:
    """Compute each person's shortest-path distance from the person with the most movies."""
    movie_people = materialize(_get_people_per_movie(movies))
    source_node = top_k(
        explode_memberships(movie_people).groupBy("node").count(),
        [desc("count"), "node"],
        1,
    )
    return distances_from(movie_people, source_node).toDF(
        "person_id", "degrees", "via_id"
    )


def find_similar_movies(
    movies: DataFrame, config: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Find each movie's nearest neighbors by overlap of directors and stars."""
    neighbors = find_nearest_neighbors(
        _get_people_per_movie(movies).withColumnRenamed("group", "id"), config
    )
    return neighbors.withColumnRenamed("shared", "shared_people")


def _get_people_per_movie(movies: DataFrame) -> DataFrame:
    deduplicated = catalog.deduplicate_by_id(movies, ["id", "directors_id", "stars_id"])
    return deduplicated.select(
        col("id").alias("group"), catalog.people_set().alias("members")
    )
