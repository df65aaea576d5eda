"""Inverted index search for long sets, which have too many subsets to enumerate.

A neighbour must contain one of the set's rarer members (prefix filtering: Chaudhuri, Ganti and
Kaushik, 2006). Each set probes the index with those that occur in at most `max_rare_count` sets.
A set's frequent members form its core, and sets with the same core and size form a family. All sets
in a family are equally similar to any set with which they share no rare member, so the signatures
of a core are looked up once per family, and only a family's first few sets can be returned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    stack,
)

from cinelake.operators.joins import salted_join
from cinelake.operators.similarity.search import (
    OVERLAP_COLUMNS,
    SearchConfig,
    rank_similar_items,
    deduplicate_sets,
    get_self_overlaps,
)
from cinelake.operators.similarity.signatures import generate_candidate_pairs
from cinelake.scratch import materialize
from cinelake.session import shuffle_partitions


def find_overlaps(sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Return overlaps that include each set's nearest neighbours among pairs with a long set."""
    postings = _postings(sets)
    is_rare = col("count") <= search.max_rare_count
    pairs = _look_up(
        _probes(postings, search).filter(is_rare), postings.filter(is_rare), search
    )
    if not postings.filter(~is_rare).isEmpty():
        pairs = pairs.union(_pairs_by_family(postings.filter(~is_rare), search))
    return _compare(pairs, sets, search)


def _pairs_by_family(frequent_postings: DataFrame, search: SearchConfig) -> DataFrame:
    """Pair each set with the top matches for its family."""
    cores = materialize(
        frequent_postings.groupBy(col("set_id").alias("id"), "size")
        .agg(sort_array(collect_list("member")).alias("members"))
        .filter(search.is_enough(F.size("members"), col("size")))
    )
    families = materialize(deduplicate_sets(cores, search))
    pairs = _symmetrize_pairs(
        generate_candidate_pairs(_postings(families), search), search
    )
    inter_family = _compare(pairs, families, search)
    intra_family = get_self_overlaps(
        families.filter(col("size") > search.max_short_set), search
    )
    top_matches = rank_similar_items(inter_family.union(intra_family), search).join(
        families, "set_id"
    )
    return (
        salted_join(cores, top_matches, ["members", "size"], spread_by="id")
        .filter(col("id") != col("similar_id"))
        .select("id", "similar_id")
    )


def _postings(sets: DataFrame) -> DataFrame:
    """Build an inverted index: a row per set and `member`, with the `count` of sets containing it."""
    postings = sets.select("set_id", "size", explode("members").alias("member"))
    counts = postings.groupBy("member").count()
    return materialize(salted_join(postings, counts, ["member"], spread_by="set_id"))


def _probes(postings: DataFrame, search: SearchConfig) -> DataFrame:
    """Prefix-filter long sets, dropping the most frequent members that alone cannot qualify."""
    rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("count"), "member")
    )
    return (
        postings.filter((col("size") > search.max_short_set) & (col("count") > 1))
        .withColumn("place", rank)
        .filter(search.is_enough(col("place"), col("size")))
    )


def _look_up(probes: DataFrame, postings: DataFrame, search: SearchConfig) -> DataFrame:
    """Match probes to indexed sets of equal or smaller size, returning pairs in both directions."""
    index = postings.select("member", "set_id", "size").toDF(
        "member", "other_id", "other_size"
    )
    return _symmetrize_pairs(
        salted_join(index, probes, ["member"], spread_by="other_id"), search
    )


def _symmetrize_pairs(candidates: DataFrame, search: SearchConfig) -> DataFrame:
    """Emit both directions of pairs whose other set is no larger and passes the length filter."""
    size = col("size")
    other_size = col("other_size")
    is_canonical = (other_size < size) | (
        (other_size == size) & (col("other_id") < col("set_id"))
    )
    both_directions = stack(lit(2), "set_id", "other_id", "other_id", "set_id")
    return candidates.filter(is_canonical & search.is_enough(other_size, size)).select(
        both_directions.alias("set_id", "other_id")
    )


def _compare(pairs: DataFrame, sets: DataFrame, search: SearchConfig) -> DataFrame:
    """Compute overlaps for (`set_id`, `other_id`) pairs and keep those that meet the thresholds."""
    other_sets = sets.toDF("other_id", "other_ids", "other_members", "other_size")
    # Similar sets compress so well that Spark would otherwise run all comparisons in a few tasks.
    return (
        salted_join(
            materialize(pairs.distinct()), other_sets, ["other_id"], spread_by="set_id"
        )
        .repartition(shuffle_partitions(sets.sparkSession), "set_id")
        .join(sets, "set_id")
        .withColumn("shared", F.size(array_intersect("members", "other_members")))
        .filter(search.qualifies())
        .select(*OVERLAP_COLUMNS)
    )
