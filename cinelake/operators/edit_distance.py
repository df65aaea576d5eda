"""An exact similarity join on strings within Levenshtein distance 1.

Each reference string is split into blocks. A single edit affects one block, so any string within
one edit has the same prefix before that block and the same suffix after it. The join key is the
prefix and suffix around each block. Strings that share a key are nearly identical, so a common
first or last word alone does not produce a candidate pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    left,
    levenshtein,
    lit,
    right,
    sequence,
    xxhash64,
)

from cinelake.session import shuffle_partitions

# Strings up to this length use one block per code point. Caps the key count for very long strings.
BLOCKS = 128


def join_within_one_edit(
    queries: DataFrame, references: DataFrame, max_blocks: int = BLOCKS
) -> DataFrame:
    """Return all pairs that differ by at most one code point insertion, deletion or substitution.

    `queries` and `references` must have one row per distinct non-empty `text`. The result has the
    columns `sought` (the query), `known` (the reference) and `edits`.
    """
    text_length = F.length("text")
    candidate_lengths = explode(array(text_length - 1, text_length, text_length + 1))
    query_keys = _block_keys(queries, candidate_lengths, max_blocks).withColumnRenamed(
        "text", "sought"
    )
    reference_keys = _block_keys(references, text_length, max_blocks).withColumnRenamed(
        "text", "known"
    )
    return (
        query_keys.join(reference_keys.hint("merge"), "key")
        .select("sought", "known", levenshtein("sought", "known", 1).alias("edits"))
        .filter(col("edits") >= 0)
        .distinct()
    )


def _block_keys(
    texts: DataFrame, reference_length: Column, max_blocks: int
) -> DataFrame:
    """Generate one join key per block of a reference string of `reference_length` code points."""
    text = col("text")
    length = col("length")
    block = col("block")
    num_blocks = least(length, lit(max_blocks))

    def block_offset(block_index: Column) -> Column:
        return (length.cast("bigint") * block_index / num_blocks).cast("int")

    prefix = left(text, block_offset(block))
    suffix = right(text, length - block_offset(block + 1))
    # Repartition explicitly: Spark would size tasks by the input, not by the many exploded keys.
    return (
        texts.repartition(shuffle_partitions(texts.sparkSession), "text")
        .select("text", reference_length.alias("length"))
        .filter(length > 0)
        .withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
        .select("text", xxhash64(length, block, prefix, suffix).alias("key"))
    )
