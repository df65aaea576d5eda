"""Joins that handle key skew on the left side.

`how` may be "inner", "left", "left_semi" or "left_anti". Join keys are matched by name.
"""

from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cinelake.session import shuffle_partitions

MAX_BROADCAST_BYTES = 16 * 2**20
HOT_KEY_ROWS = 10_000
# A key outside the 1000 most frequent has under 0.1% of the rows. Adaptive execution handles those.
MAX_HOT_KEYS = 1000

_CELL_OVERHEAD_BYTES = 16
_KEY_HASH_BUCKETS = 2**14


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys that have at least `HOT_KEY_ROWS` rows."""
    return _get_hot_key_hashes(rows.groupBy(xxhash64(*keys).alias("key_hash")).count())


def find_hot_keys_from_counts(counts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hot key hashes from `counts`, which has one row per key with its `count`."""
    return _get_hot_key_hashes(
        counts.select(xxhash64(*keys).alias("key_hash"), "count")
    )


def build_hot_key_filter(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches rows with hot keys, with few false positives.

    Intended for mostly unique keys, all of which `find_hot_keys` would shuffle. Here each task
    emits counts for only a fixed number of hash buckets, and a bucket is hot if its count exceeds
    the median by at least `HOT_KEY_ROWS`.
    """
    bucket = pmod(xxhash64(*keys), lit(_KEY_HASH_BUCKETS))
    counts = dict(rows.groupBy(bucket).count().collect())
    median_count = median(counts.get(i, 0) for i in range(_KEY_HASH_BUCKETS))
    return bucket.isin(
        [i for i, count in counts.items() if count - median_count >= HOT_KEY_ROWS]
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join with hot keys salted, replicating the matching rows of `table` for each salt.

    `spread_by` is a column of `rows` that varies within a key. Detecting hot keys scans `rows`;
    pass `hot`, from `find_hot_keys`, when the same rows are joined repeatedly.
    """
    hot = find_hot_keys(rows, keys) if hot is None else hot
    if not hot:
        return rows.join(table, list(keys), how)
    is_hot = _is_hot_key(rows, keys, hot)
    return salted_join_where(rows, table, keys, how, spread_by=spread_by, where=is_hot)


def bucketed_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    hot: Sequence[int],
) -> DataFrame:
    """Run an inner `salted_join` to a table bucketed by `keys`, shuffling only its hot keys.

    If there are hot keys, both sides are read twice.
    """
    is_hot = _is_hot_key(rows, keys, hot)
    hot_joined = salted_join(
        rows.filter(is_hot), table.filter(is_hot), keys, spread_by=spread_by, hot=hot
    )
    return rows.filter(~is_hot).join(table, list(keys)).unionByName(hot_joined)


def salted_join_where(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    where: Column | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join, salting each key that matches `where` (all by default) into `salts` buckets."""
    where = lit(True) if where is None else where
    salts = salts or min(4 * shuffle_partitions(rows.sparkSession), 4096)
    row_salt = when(where, pmod(xxhash64(spread_by), lit(salts)).cast("int")).otherwise(
        0
    )
    all_salts = sequence(lit(0), when(where, salts - 1).otherwise(0))
    replicated = table.withColumn("_salt", explode(all_salts))
    return (
        rows.withColumn("_salt", row_salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )


def hybrid_broadcast_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with one row per key, broadcasting hot keys and shuffling the rest.

    Unlike salting, this also handles skew from exact duplicate rows. At most `MAX_HOT_KEYS` rows
    are broadcast. Both sides are read more than once, so they should be cheap to read.
    """
    hot = find_hot_keys(rows, keys)
    if not hot:
        return rows.join(table, list(keys), how)
    is_hot = _is_hot_key(rows, keys, hot)
    broadcast_joined = rows.filter(is_hot).join(
        broadcast(table.filter(is_hot)), list(keys), how
    )
    shuffle_joined = rows.filter(~is_hot).join(table.filter(~is_hot), list(keys), how)
    return broadcast_joined.unionByName(shuffle_joined)


def dimension_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join to a dimension table that has one row per key and is expected to be small.

    The table is broadcast if its estimated size is at most `max_bytes`, which avoids shuffling
    `rows`. Otherwise the join falls back to `hybrid_broadcast_join`.
    """
    if _estimate_size_in_bytes(table) <= max_bytes:
        return rows.join(broadcast(table), list(keys), how)
    return hybrid_broadcast_join(rows, table, keys, how)


def _get_hot_key_hashes(counts: DataFrame) -> list[int]:
    hot_key_counts = counts.filter(col("count") >= HOT_KEY_ROWS).orderBy(desc("count"))
    return [row.key_hash for row in hot_key_counts.take(MAX_HOT_KEYS)]


def _is_hot_key(rows: DataFrame, keys: Sequence[str], hot: Sequence[int]) -> Column:
    """Build a hot key predicate for either side of the join.

    Hashes depend on data types, so keys are cast to their types in `rows`.
    """
    typed_keys = [
        col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys
    ]
    return xxhash64(*typed_keys).isin(list(hot))


def _estimate_size_in_bytes(table: DataFrame) -> int:
    row_string = concat_ws("", *[col(name).cast("string") for name in table.columns])
    row_bytes = octet_length(row_string) + _CELL_OVERHEAD_BYTES * len(table.columns)
    return table.agg(F.sum(row_bytes)).first()[0] or 0
