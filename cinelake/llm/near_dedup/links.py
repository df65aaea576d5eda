"""Verification of MinHash LSH candidates without enumerating every pair in a bucket.

A `node` is a distinct shingle set. Each bucket is first treated as a star graph: every member is
compared with the bucket's centre. This connects a cluster (`family`) of near duplicates with one
comparison per member. If a bucket still contains multiple clusters, each member outside the largest
(an outlier, or "stray") becomes the centre of its own star, so that no link is missed. Exact bounds
on set overlap prune most outliers, and most of the remaining edges, before any set is shuffled.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cinelake.llm.near_dedup.components import link_components, merge_components
from cinelake.llm.near_dedup.sketches import PARITY_LONGS
from cinelake.operators.joins import bucketed_join, find_hot_keys, salted_join
from cinelake.scratch import materialize

# Large buckets are split into parts of about this size to spread an outlier's pairs across tasks.
MEMBERS_PER_PART = 512
# Above this many outliers, pairing a bucket's members costs more than counting their shingles.
CROWD_OF_STRAYS = 1024

# A member's shape is its shingle count, plus the number of its shareable shingles inside and
# outside the bucket centre's set. Text length bounds the number of distinct shapes in a bucket.
_SHAPE_COLUMNS = ["bucket", "size", "inside", "outside"]
_MEMBER_COLUMNS = ["bucket", "node", "family", "centre"]


@dataclass(frozen=True)
class Candidates:
    """Nodes that share an LSH bucket with at least one other node."""

    # `bucket`, `node`, and `mates` (the node's collision count across all its buckets).
    members: DataFrame
    # The buckets to salt, as returned by `find_hot_keys_from_counts`.
    hot_buckets: list[int]
    # `node`, with its `size`, `shingles` and `parity` bits, bucketed for joins on `node`.
    sets: DataFrame
    similarity: Fraction

    def components(self) -> DataFrame:
        """Return each `node` with the id of its connected `component`."""
        star_edges = materialize(self._confirm(self._star_edges(), ["centre"]))
        star_components = link_components(
            star_edges.filter("is_link").select("node", "centre")
        )
        nodes = self.sets.select("node").join(star_components, "node", "left")
        cluster_id = coalesce("component", "node").alias("family")
        clusters = materialize(nodes.select("node", cluster_id))
        candidates = self._sift(self._unsettled(clusters), star_edges)
        cross_edges = self._confirm(
            self._stray_edges(candidates), ["node", "centre"]
        ).filter("is_link")
        return merge_components(
            clusters, cross_edges.select("family", "centre_family").distinct()
        )

    def _star_edges(self) -> DataFrame:
        """Pair each bucket's `centre` with every other member."""
        edges = self._per_bucket(
            self.members, self.members.groupBy("bucket").agg(_bucket_centre())
        )
        return edges.filter(col("node") != col("centre")).select("node", "centre")

    def _unsettled(self, clusters: DataFrame) -> DataFrame:
        """Return the members of buckets that span multiple clusters, with `family` and `centre`."""
        clustered = self.members.join(clusters, "node")
        is_mixed = (F.min("family") != F.max("family")).alias("is_mixed")
        mixed_buckets = (
            clustered.groupBy("bucket")
            .agg(_bucket_centre(), is_mixed)
            .filter("is_mixed")
        )
        return materialize(
            self._per_bucket(clustered, mixed_buckets).select(_MEMBER_COLUMNS)
        )

    def _sift(self, members: DataFrame, star_edges: DataFrame) -> DataFrame:
        """Prune members that cannot gain a link, with a second pass for outlier-heavy buckets."""
        remaining = self._of_fitting_shapes(
            self._shaped(members, star_edges, within=[])
        )
        has_many_outliers = col("count") - col("largest.count") > CROWD_OF_STRAYS
        heavy_buckets = (
            _compute_bucket_stats(remaining).filter(has_many_outliers).select("bucket")
        )
        if heavy_buckets.isEmpty():
            return remaining
        heavy_members = self._per_bucket(remaining, heavy_buckets).select(
            _MEMBER_COLUMNS
        )
        refiltered = self._of_fitting_shapes(
            self._shaped(heavy_members, star_edges, within=["bucket"])
        )
        return materialize(
            self._per_bucket(remaining, heavy_buckets, "left_anti").unionByName(
                refiltered
            )
        )

    def _shaped(
        self, members: DataFrame, star_edges: DataFrame, within: list[str]
    ) -> DataFrame:
        """Return the members with enough shareable shingles for a link, with shape and `parity`."""
        nodes = members.select(*within, explode(array("node", "centre")).alias("node"))
        node_stats = _with_shared_shingle_count(
            self.sets.join(nodes.distinct(), "node"), within
        )
        shareable = col("shareable")
        candidates = node_stats.filter(
            self._suffices(shareable, col("size") + shareable)
        )
        with_overlap = members.join(candidates, [*within, "node"]).join(
            star_edges, ["node", "centre"], "left"
        )
        inside = coalesce("common", shareable)
        with_shape = with_overlap.withColumns(
            {"inside": inside, "outside": shareable - inside}
        )
        return materialize(
            with_shape.select(*_MEMBER_COLUMNS, "size", "inside", "outside", "parity")
        )

    def _of_fitting_shapes(self, members: DataFrame) -> DataFrame:
        """Keep the members whose shape allows a link to another cluster in the same bucket.

        Two members from different clusters are enough to represent a shape. Large clusters that
        fall just short of the threshold are thus ruled out without pairing all their members.
        """
        member = struct("family", "node")
        min_max = array_distinct(array(F.min(member), F.max(member))).alias("ends")
        representatives = materialize(
            members.groupBy(_SHAPE_COLUMNS)
            .agg(min_max)
            .select(*_SHAPE_COLUMNS, inline("ends"))
        )
        compatible_pairs = self._meetings(representatives).filter(self._shapes_fit())
        compatible_shapes = (
            compatible_pairs.select(inline(array("a", "b")))
            .select(_SHAPE_COLUMNS)
            .distinct()
        )
        return materialize(
            salted_join(
                members,
                compatible_shapes,
                _SHAPE_COLUMNS,
                "left_semi",
                spread_by="node",
            )
        )

    def _stray_edges(self, members: DataFrame) -> DataFrame:
        """Return candidate edges from each outlier (`centre`) to other clusters in its bucket."""
        a, b = col("a"), col("b")
        total_size = a["size"] + b["size"]
        parity_xor = [
            a["parity"][i].bitwiseXOR(b["parity"][i]) for i in range(PARITY_LONGS)
        ]
        hamming_distance = reduce(add, map(bit_count, parity_xor))
        may_link = self._shapes_fit() & self._suffices(
            (total_size - hamming_distance) / 2, total_size
        )
        edges = self._meetings(members).filter(may_link)
        return edges.select(
            "b.node",
            "b.family",
            a["node"].alias("centre"),
            a["family"].alias("centre_family"),
        )

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Pair each outlier `a` with the members `b` of other clusters in its bucket."""
        with_stats = self._per_bucket(members, _compute_bucket_stats(members))
        member = struct(*members.columns)
        is_outlier = col("family") != col("largest.family")
        num_salts = ceil(col("count") / MEMBERS_PER_PART)
        all_salts = explode(sequence(lit(0), num_salts - 1)).alias("part")
        salt = pmod(xxhash64("node"), num_salts).alias("part")
        outliers = with_stats.filter(is_outlier).select(
            "bucket", all_salts, member.alias("a")
        )
        salted_members = with_stats.select(
            "bucket", salt, member.alias("b"), is_outlier.alias("both_stray")
        )
        is_canonical_pair = ~col("both_stray") | (col("a.family") < col("b.family"))
        return outliers.join(salted_members, ["bucket", "part"]).filter(
            is_canonical_pair
        )

    def _confirm(self, edges: DataFrame, skewed_columns: list[str]) -> DataFrame:
        """Deduplicate and verify edges, adding the `common` shingle count and `is_link`."""
        pairs = edges = materialize(edges.distinct())
        # Join the centre's set first, so its nodes' sets are not all shuffled to a single task.
        for join_key, salt_column in (("centre", "node"), ("node", "centre")):
            sets = self.sets.select(
                col("node").alias(join_key), col("shingles").alias(f"of_{join_key}")
            )
            hot_keys = (
                find_hot_keys(edges, [join_key]) if join_key in skewed_columns else []
            )
            pairs = bucketed_join(
                pairs, sets, [join_key], spread_by=salt_column, hot=hot_keys
            )
        overlap = size(array_intersect("of_node", "of_centre")).cast("long")
        total_size = size("of_node").cast("long") + size("of_centre")
        is_link = self._suffices(col("common"), total_size).alias("is_link")
        return pairs.withColumn("common", overlap).select(
            *edges.columns, "common", is_link
        )

    def _shapes_fit(self) -> Column:
        """Check whether the shapes of members `a` and `b` allow enough overlap for a link."""
        max_overlap = least("a.inside", "b.inside") + least("a.outside", "b.outside")
        return self._suffices(max_overlap, col("a.size") + col("b.size"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets meet the Jaccard threshold, given their overlap and summed size."""
        numerator, denominator = self.similarity.as_integer_ratio()
        return (denominator + numerator) * overlap >= numerator * total_size

    def _per_bucket(
        self, members: DataFrame, buckets: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted_join(
            members, buckets, ["bucket"], how, spread_by="node", hot=self.hot_buckets
        )


def _bucket_centre() -> Column:
    """Return an aggregate that selects a bucket's centre: the node with the most collisions."""
    return F.max(struct("mates", "node"))["node"].alias("centre")


def _compute_bucket_stats(members: DataFrame) -> DataFrame:
    """Return each `bucket` with its member `count` and the size and id of its `largest` cluster."""
    cluster_sizes = members.groupBy("bucket", "family").count()
    return cluster_sizes.groupBy("bucket").agg(
        F.sum("count").alias("count"), F.max(struct("count", "family")).alias("largest")
    )


def _with_shared_shingle_count(sets: DataFrame, within: list[str]) -> DataFrame:
    """Count each set's `shareable` shingles: those also in another set of its `within` group."""
    # Use a hash as a compact node key. On a collision, treat all the node's shingles as shareable.
    tagged = sets.withColumn("tag", xxhash64(*within, "node"))
    exploded = tagged.select(*within, "tag", explode("shingles").alias("shingle"))
    frequencies = exploded.groupBy(*within, "shingle").agg(
        F.min("tag").alias("tag"), count("*").alias("n")
    )
    unshared_counts = frequencies.filter("n = 1").groupBy("tag").count()
    with_counts = tagged.drop("shingles").join(unshared_counts, "tag", "left")
    has_unique_tag = count("*").over(Window.partitionBy("tag")) == 1
    shareable = col("size") - coalesce(when(has_unique_tag, col("count")), lit(0))
    return with_counts.select(
        *within, "node", "size", "parity", shareable.alias("shareable")
    )
