"""Deduplicate items into sets, find each set's top matches and join them back to the items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from cinelake.operators.joins import salted_join
from cinelake.operators.similarity import long_sets, short_sets
from cinelake.operators.similarity.search import (
    SearchConfig,
    rank_similar_items,
    deduplicate_sets,
    get_self_overlaps,
)
from cinelake.scratch import materialize

_NEIGHBOR_COLUMNS = ("similar_id", "shared", "similarity")


def find_nearest_neighbors(items: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each item's nearest neighbours, ranked by similarity descending and then by id.

    `items` has a unique `id` and `members`, an array of distinct non-null values. The result has
    the columns `id`, `place`, `similar_id`, `shared` and `similarity`.
    """
    size = F.size("members")
    items = materialize(
        items.filter(size >= search.min_shared).select(
            "id", sort_array("members").alias("members"), size.alias("size")
        )
    )
    sets = materialize(deduplicate_sets(items, search))
    top_matches = (
        _get_top_items_per_set(sets, search)
        .join(sets, "set_id")
        .select("members", "shortlist")
    )
    neighbors = F.filter(
        "shortlist", lambda candidate: candidate["similar_id"] != col("id")
    )
    return (
        salted_join(items, top_matches, ["members"], spread_by="id")
        .select(
            "id",
            posexplode(F.slice(neighbors, 1, search.partners)).alias(
                "index", "partner"
            ),
        )
        .select(
            "id", col("index") + 1, *[f"partner.{name}" for name in _NEIGHBOR_COLUMNS]
        )
        .toDF("id", "place", *_NEIGHBOR_COLUMNS)
    )


def _get_top_items_per_set(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each set's most similar items in rank order, including the set's own items."""
    size = col("size")
    overlaps = get_self_overlaps(sets, search).union(
        short_sets.overlaps(sets.filter(size <= search.max_short_set), search)
    )
    if (
        min_long_size := sets.filter(size > search.max_short_set)
        .agg(F.min(size))
        .first()[0]
    ):
        eligible_sets = sets.filter(size >= search.fewest_shared(min_long_size))
        overlaps = overlaps.union(long_sets.find_overlaps(eligible_sets, search))
    ranked_items = sort_array(collect_list(struct("place", *_NEIGHBOR_COLUMNS)))
    return (
        rank_similar_items(overlaps, search)
        .groupBy("set_id")
        .agg(ranked_items.alias("shortlist"))
    )
