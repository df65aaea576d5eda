"""Candidate generation for sets of only frequent members, where one match is not selective.

Such sets are joined on a signature of three shared members. To limit the number of signatures for a
long set, members are hashed into classes and each signature is drawn from one class: of any
`2k + 1` shared members, three fall into the same one of `k` classes (Wang et al., 2016). With
members sorted by ascending frequency, the first `2k + 1` shared members must be followed by the
rest of the overlap in both sets. Signatures positioned too late for that are either not generated
or not joined (positional filtering).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cinelake.operators.joins import salted_join
from cinelake.operators.similarity.search import SearchConfig
from cinelake.scratch import materialize

SIGNATURE_MEMBERS = 3
# A set has at most one hash class per this many members of its required overlap.
_SHARED_PER_CLASS = 4


def generate_candidate_pairs(postings: DataFrame, search: SearchConfig) -> DataFrame:
    """Pair each long set (`set_id`, `size`) with candidate neighbours (`other_id`, `other_size`).

    `postings` has a row per `set_id` and `member`, with the member's `count` and the set's `size`,
    which may include members that have no row. Every neighbour of equal or smaller size is found.
    """
    length = min(SIGNATURE_MEMBERS, search.fewest_shared(search.max_short_set + 1))
    size = col("size")
    other_size = col("other_size")
    frequency_window = Window.partitionBy("set_id").orderBy(desc("count"), "member")
    members = postings.filter(col("count") > 1).withColumn(
        "behind", row_number().over(frequency_window) - 1
    )

    def with_overlap_bound(level: Column) -> DataFrame:
        """Add `level` and `room`, the maximum overlap whose first signature can end at a member."""
        max_overlap = col("behind") + _num_classes() * (length - 1) + 1
        return members.withColumn("level", level).withColumn("room", max_overlap)

    def can_meet_threshold(max_overlap: Column, candidate_size: Column) -> Column:
        return search.is_enough(max_overlap, size + candidate_size - max_overlap)

    # The larger set of a pair determines the class count, so index each set at every possible level.
    max_neighbor_size = (
        size * search.min_similarity.denominator / search.min_similarity.numerator
    )
    levels = sequence(
        _log2_num_classes(size, search), _log2_num_classes(max_neighbor_size, search)
    )
    index_members = with_overlap_bound(explode(levels)).filter(
        can_meet_threshold(col("room"), size)
    )
    probes = with_overlap_bound(_log2_num_classes(size, search)).filter(
        (size > search.max_short_set) & search.is_enough(col("room"), size)
    )
    index = _generate_signatures(index_members, length).toDF(
        "signature", "other_id", "other_size", "other_room"
    )
    candidates = salted_join(
        materialize(index),
        _generate_signatures(probes, length),
        ["signature"],
        spread_by="other_id",
    )
    return candidates.filter(
        can_meet_threshold(least("room", "other_room"), other_size)
    )


def _log2_num_classes(size: Column, search: SearchConfig) -> Column:
    """Return the base-2 logarithm of the number of hash classes for a set of `size`."""
    num_classes = size * float(search.min_similarity / _SHARED_PER_CLASS)
    return floor(log2(greatest(num_classes, lit(1.0))))


def _num_classes() -> Column:
    return F.pow(2, "level").cast("long")


def _generate_signatures(members: DataFrame, length: int) -> DataFrame:
    """Generate a `signature` for each combination of `length` members within a hash class.

    Each signature keeps the overlap bound (`room`) of its last member.
    """
    hash_class = pmod(xxhash64("member"), _num_classes())
    sorted_members = sort_array(collect_list(struct("room", "member")), asc=False)
    signatures = members.groupBy("set_id", "size", "level", hash_class).agg(
        sorted_members.alias("rest")
    )
    signatures = signatures.withColumn("signature", col("level"))
    for _ in range(length):
        signatures = signatures.select(
            "*", posexplode("rest").alias("index", "pick")
        ).select(
            xxhash64("signature", "pick.member").alias("signature"),
            "set_id",
            "size",
            "pick.room",
            F.slice("rest", col("index") + 2, F.size("rest")).alias("rest"),
        )
    return signatures.drop("rest")
