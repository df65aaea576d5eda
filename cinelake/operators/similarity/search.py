"""Similarity search configuration, and helpers for the two schemas shared by the search stages.

sets: `set_id`, `ids`, `members` and `size`. `ids` holds the lowest few ids of the items that a set
    represents, and `set_id` is the lowest.
overlaps: `set_id`, `size`, `other_ids`, `other_size` and the number of `shared` members.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, get, sort_array

from cinelake.operators.ranking import top_k_per_group

OVERLAP_COLUMNS = ("set_id", "size", "other_ids", "other_size", "shared")


@dataclass(frozen=True)
class SearchConfig:
    """The number of neighbours per item, and the overlap and similarity thresholds they must meet.

    Two settings affect performance but never the result: `max_short_set` is the maximum size of a
    short set, and `max_rare_count` is the maximum number of sets that contain a rare member.
    """

    partners: int
    min_shared: int
    min_similarity: Fraction
    max_short_set: int = 8
    max_rare_count: int = 32

    @property
    def shortlist(self) -> int:
        """The number of candidates kept per set: `partners` plus one for a possible self-match."""
        return self.partners + 1

    def fewest_shared(self, size: int) -> int:
        """Return the minimum overlap between a set of `size` and any neighbour."""
        return max(self.min_shared, math.ceil(self.min_similarity * size))

    def is_enough(self, shared: Column, total: Column) -> Column:
        """Check that `shared` meets `min_shared` and `shared / total` meets `min_similarity`."""
        threshold = self.min_similarity
        is_similar = shared * threshold.denominator >= total * threshold.numerator
        return is_similar & (shared >= self.min_shared)

    def qualifies(self) -> Column:
        """Check that a pair of sets meets the overlap and Jaccard similarity thresholds."""
        return self.is_enough(col("shared"), _union_size())


def deduplicate_sets(items: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the distinct sets of `items`, which have an `id`, sorted `members` and a `size`."""
    return (
        top_k_per_group(items, ["members", "size"], ["id"], search.shortlist)
        .groupBy("members", "size")
        .agg(sort_array(collect_list("id")).alias("ids"))
        .select(get("ids", 0).alias("set_id"), "ids", "members", "size")
    )


def get_self_overlaps(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the self-overlap of each set that has multiple items and meets the thresholds."""
    multi_item_sets = sets.filter(F.size("ids") > 1)
    overlaps = multi_item_sets.select(
        "set_id", "size", "ids", "size", F.size("members")
    )
    return overlaps.toDF(*OVERLAP_COLUMNS).filter(search.qualifies())


def rank_similar_items(overlaps: DataFrame, search: SearchConfig) -> DataFrame:
    """Return each set's top matches as `set_id`, `place`, `similar_id`, `shared`, `similarity`."""
    candidates = overlaps.select(
        "set_id",
        explode("other_ids").alias("similar_id"),
        "shared",
        (col("shared") / _union_size()).alias("similarity"),
    )
    order_by = [desc("similarity"), "similar_id"]
    return top_k_per_group(candidates, ["set_id"], order_by, search.shortlist)


def _union_size() -> Column:
    return col("size") + col("other_size") - col("shared")
