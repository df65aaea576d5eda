"""Removal of all long substrings that occur more than once in the corpus.

1. Represent each document as runs of windows that share an anchor, without shuffling any text.
2. Drop runs whose anchor occurs once, as they cannot repeat. Shard the rest's text by anchor.
3. Build a suffix array per shard and mark the windows that match an adjacent entry.

A hot anchor that is too frequent for one shard is salted across several. Each of those emits one
representative per distinct window, anchored by the hash of the whole window, and steps 2 and 3
are repeated on the representatives. Each pass divides the largest anchor count by the group size.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    substring,
    xxhash64,
)

from cinelake.llm.corpus import DOC_KEY, keyed, working_tables
from cinelake.llm.spans import remove_spans, merge_ranges
from cinelake.llm.suffix_dedup.anchors import RUN_SCHEMA, anchor_runs
from cinelake.llm.suffix_dedup.shards import MATCH_SCHEMA, search_shards
from cinelake.llm.tasks import explode_texts, map_partitions
from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.scratch import materialize


def remove_repeated_strings(
    docs: DataFrame, *, length: int = 200, group_runs: int = 4096
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text. Matches never cross
    document boundaries. `group_runs` bounds memory per shard and does not affect the result.

    Returns `doc_id`, `n_bytes`, the removed byte `spans`, and the remaining bytes as `kept`, which
    may begin or end mid-character. Nothing is removed from null, empty or short texts. Every row
    counts as an occurrence regardless of `doc_id`, so duplicate rows match each other.
    """
    if length < 1 or group_runs < 4:
        raise ValueError("`length` must be at least 1, and `group_runs` at least 4.")
    texts = keyed(docs).select(*DOC_KEY, col("text").cast("binary"))
    with working_tables(docs.sparkSession) as persist_result:
        runs = materialize(
            explode_texts(texts, partial(anchor_runs, length=length), RUN_SCHEMA)
        )
        duplicate_runs = []
        while not duplicate_runs or not runs.isEmpty():
            segments = _segments(
                texts, materialize(_find_candidate_runs(runs, group_runs)), length
            )
            shards = segments.repartition("group").sortWithinPartitions("group")
            matches = materialize(
                map_partitions(
                    shards, partial(search_shards, length=length), MATCH_SCHEMA
                )
            )
            duplicate_runs.append(matches.filter(isnull("anchor")))
            runs = matches.filter(isnotnull("anchor")).withColumn("occurrences", lit(1))
        end = col("start") + col("windows") + (length - 1)
        spans = persist_result(
            merge_ranges(reduce(DataFrame.union, duplicate_runs).withColumn("end", end))
        )
    return remove_spans(docs, spans)


def _find_candidate_runs(runs: DataFrame, group_runs: int) -> DataFrame:
    """Collect each document's `runs` with a non-unique anchor and assign each to a `group`."""
    anchor_counts = runs.groupBy("anchor").agg(F.sum("occurrences").alias("count"))
    repeated_anchors = materialize(anchor_counts.filter(col("count") > 1))
    position_hash = xxhash64(*DOC_KEY, "start")
    candidates = salted_join(
        runs.withColumn("place", position_hash),
        repeated_anchors,
        ["anchor"],
        spread_by="place",
        hot=find_hot_keys_from_counts(repeated_anchors, ["anchor"]),
    )
    num_groups = ceil(col("count") / group_runs)
    group = xxhash64("anchor", pmod(position_hash, num_groups))
    run = struct(
        "start", "windows", group.alias("group"), (num_groups > 1).alias("crowded")
    )
    distinct_runs = collect_set(run)
    return candidates.groupBy(DOC_KEY).agg(
        distinct_runs.alias("runs"),
        (count("*") > size(distinct_runs)).alias("row_is_repeated"),
    )


def _segments(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """Return one row per candidate run, with the `text` that its windows cover."""
    joined = texts.dropDuplicates(DOC_KEY).join(candidates, DOC_KEY)
    segment_text = substring("text", col("start") + 1, col("windows") + (length - 1))
    runs = joined.select(*DOC_KEY, "row_is_repeated", "text", inline("runs"))
    return runs.withColumn("text", segment_text)
