"""Similarity search for short sets, using shared subsets as join keys.

Among sets of the same size that contain a subset, only the first few by id can be a top match.
The cost therefore stays linear even if a third of all sets are similar.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    get,
    getbit,
    inline,
    struct,
    xxhash64,
)

from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.operators.ranking import top_k_per_group
from cinelake.operators.similarity.search import SearchConfig
from cinelake.scratch import materialize


def overlaps(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return overlaps that include each set's nearest neighbours among `sets`.

    A nearest neighbour is always a top candidate for the pair's full intersection. Other sets may
    match only on a smaller subset, which undercounts their overlap, but they would not have been
    top matches anyway.
    """
    subsets = _filter_repeated_subsets(_explode_subsets(sets, search))
    candidate = struct(
        col("set_id").alias("other_id"),
        col("ids").alias("other_ids"),
        col("size").alias("other_size"),
    )
    candidates = (
        top_k_per_group(subsets, ["subset", "size"], ["set_id"], search.shortlist)
        .groupBy("subset")
        .agg(collect_list(candidate).alias("leaders"))
    )
    return (
        salted_join(
            subsets.drop("ids"),
            candidates.hint("merge"),
            ["subset"],
            spread_by="set_id",
        )
        .select("set_id", "size", F.size("subset").alias("shared"), inline("leaders"))
        .filter((col("set_id") != col("other_id")) & search.qualifies())
        .groupBy("set_id", "size", "other_ids", "other_size")
        .agg(F.max("shared").alias("shared"))
    )


def _explode_subsets(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Explode each set into one row per subset that is large enough to meet the minimum overlap."""

    def build_masks_sql(size: int) -> str:
        lengths = range(search.fewest_shared(size), size + 1)
        combos = (
            combo for length in lengths for combo in combinations(range(size), length)
        )
        return (
            f"array({', '.join(str(sum(1 << i for i in combo)) for combo in combos)})"
        )

    masks_sql = ", ".join(
        build_masks_sql(size) for size in range(search.max_short_set + 1)
    )
    masks_by_size = expr(f"array({masks_sql})").cast("array<array<int>>")
    subset = F.filter("members", lambda _, index: getbit("mask", index) == 1)
    return sets.withColumn("mask", explode(get(masks_by_size, col("size")))).select(
        "set_id", "ids", "size", subset.alias("subset")
    )


def _filter_repeated_subsets(subsets: DataFrame) -> DataFrame:
    """Count subset hashes to cheaply prune subsets that occur in only one set, as most do."""
    hashed = subsets.withColumn("hash", xxhash64("subset"))
    counts = materialize(hashed.groupBy("hash").count().filter(col("count") > 1))
    hot_keys = find_hot_keys_from_counts(counts, ["hash"])
    repeated = salted_join(
        hashed, counts, ["hash"], "left_semi", spread_by="set_id", hot=hot_keys
    )
    return materialize(repeated.drop("hash"))
