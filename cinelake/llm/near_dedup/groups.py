"""Near-duplicate detection by clustering documents with similar shingle sets.

Documents with identical sets are first collapsed into one node, so duplicates add no work later.
Full shingle sets are computed and stored only for nodes that share an LSH bucket.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    first,
    monotonically_increasing_id,
    struct,
)

from cinelake.llm.corpus import DOC_KEY, keyed, working_tables
from cinelake.llm.near_dedup.links import Candidates
from cinelake.llm.near_dedup.sketches import Banding, parity_bits, shingle_sets
from cinelake.llm.tasks import Columns, map_texts
from cinelake.operators.joins import (
    dimension_join,
    find_hot_keys_from_counts,
    build_hot_key_filter,
    salted_join,
)
from cinelake.scratch import materialize, materialized_by


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-5,
) -> DataFrame:
    """Cluster documents by linking pairs with a shingle Jaccard index of at least `similarity`.

    Every link is verified against the full sets of 64-bit shingle hashes. A pair exactly at the
    threshold shares no bucket with a probability of about `miss_rate`. The false negative rate is
    far lower for more similar pairs.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest `doc_id` in the connected
    component), `kept`, and `text_hash` for `filter_documents`. Exactly one row per component is
    `kept`, even with duplicate rows and tied or null ids. Null, empty and blank texts have no
    shingles, are never linked, and are all kept.
    """
    if not (0.5 <= similarity <= 1 and 0 < miss_rate < 1 and shingle_words > 0):
        raise ValueError(
            "Give a similarity from 0.5 to 1, a miss rate below 1, and some words."
        )
    texts = keyed(docs)
    banding = Banding(similarity, miss_rate)
    sort_key = struct(*DOC_KEY, "row", "doc_id")
    with working_tables(docs.sparkSession) as persist:
        sketches = materialize(_compute_sketches(texts, shingle_words, banding))
        by_digest = sketches.filter(col("n_shingles") > 0).groupBy("digest")
        distinct_sets = by_digest.agg(
            F.min(sort_key).alias("first"), first("buckets").alias("buckets")
        )
        # The node id is repeated for each of its buckets, so use a number instead of the long digest.
        nodes = materialize(distinct_sets.withColumn("node", col("first.row")))
        members, hot_buckets = _find_shared_buckets(nodes)
        candidate_nodes = materialize(
            nodes.join(members, "node", "left_semi").select("node", "first.*")
        )
        sets = _build_shingle_sets(
            texts, candidate_nodes.select(*DOC_KEY, "node"), shingle_words
        )
        threshold = Fraction(similarity).limit_denominator(10_000)
        with materialized_by(sets, "node") as bucketed_sets:
            components = Candidates(
                members, hot_buckets, bucketed_sets, threshold
            ).components()

        clustered = salted_join(
            sketches,
            _select_representatives(nodes, components),
            ["digest"],
            "left",
            spread_by="row",
        )
        representative = coalesce("leader", sort_key)
        return persist(
            clustered.select(
                "doc_id",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative["row"] == col("row")).alias("kept"),
                "text_hash",
            )
        )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's shingle set `digest`, LSH `buckets`, and a unique `row` id."""

    def sketch_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets]
        return [list(map(len, sets)), digests, banding.buckets(sets)]

    sketches = map_texts(
        texts, sketch_batch, "n_shingles long, digest binary, buckets array<long>"
    )
    return sketches.withColumn("row", monotonically_increasing_id())


def _find_shared_buckets(nodes: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return the members of buckets with multiple nodes, and the hot buckets that need salting.

    A window function needs only one shuffle, but sends a whole bucket to one task. To avoid skew,
    the few potentially hot buckets are counted first and then joined back to their members.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    may_be_hot = build_hot_key_filter(entries, ["bucket"])
    is_shared = col("count") > 1
    bucket_size = count("*").over(Window.partitionBy("bucket"))
    regular_members = (
        entries.filter(~may_be_hot).withColumn("count", bucket_size).filter(is_shared)
    )
    skewed_entries = entries.filter(may_be_hot)
    bucket_counts = materialize(
        skewed_entries.groupBy("bucket").count().filter(is_shared)
    )
    hot_buckets = find_hot_keys_from_counts(bucket_counts, ["bucket"])
    skewed_members = salted_join(
        skewed_entries, bucket_counts, ["bucket"], spread_by="node", hot=hot_buckets
    )
    members = regular_members.unionByName(skewed_members)
    collision_count = F.sum(col("count") - 1).over(Window.partitionBy("node"))
    return (
        materialize(members.select("bucket", "node", collision_count.alias("mates"))),
        hot_buckets,
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_nodes: DataFrame, shingle_words: int
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, shingle_words)
        signed_hashes = [shingles.view(np.int64) for shingles in sets]
        return [list(map(len, sets)), signed_hashes, list(map(parity_bits, sets))]

    candidate_texts = (
        dimension_join(texts, candidate_nodes, DOC_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return map_texts(
        candidate_texts,
        shingle_batch,
        "size long, shingles array<long>, parity array<long>",
    )


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each node's `digest` to its representative (`leader`), its component's first row."""
    first_rows = nodes.select("node", "digest", "first")
    linked = materialize(first_rows.join(components, "node"))
    representatives = linked.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = salted_join(
        linked.drop("first"), representatives, ["component"], spread_by="node"
    )
    representative = coalesce("leader", "first")
    return first_rows.join(assignments, "digest", "left").select(
        "digest", representative.alias("leader")
    )
