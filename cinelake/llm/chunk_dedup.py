"""Substring deduplication by content-defined chunking with a gear rolling hash.

A text is split wherever its gear hash is a strict local minimum within a radius. Each boundary
depends only on the surrounding bytes, so a passage is chunked the same way at any offset, and an
insertion changes only the adjacent chunks. Chunks are then compared by digest, so finding
duplicates shuffles only digests.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64, zeroifnull

from cinelake.llm.arrays import byte_class, mix_hash, sliding_min, subdivide
from cinelake.llm.corpus import DOC_KEY, keyed, working_tables
from cinelake.llm.spans import remove_spans, merge_ranges, span_bytes
from cinelake.llm.tasks import explode_texts
from cinelake.operators.joins import find_hot_keys_from_counts, salted_join
from cinelake.scratch import materialize

# The hash shifts by one bit per byte, so this is also the rolling window size in bytes.
GEAR_BITS = 16
# Maximum chunk length as a multiple of the radius. Repetitive text may have no strict minimum.
MAX_CHUNK_RADII = 16

_GEAR_TABLE = (
    mix_hash(np.arange(256, dtype=np.uint64)) >> np.uint64(64 - GEAR_BITS)
).astype(np.uint16)
_UTF8_CONTINUATION = byte_class((0x80, 0xBF))
# Penalties added to the hash so that boundaries prefer word starts and never split a character.
_COST_AFTER = byte_class((0x21, 0xFF)).astype(np.uint32) << GEAR_BITS
_COST_BEFORE = _UTF8_CONTINUATION.astype(np.uint32) << (GEAR_BITS + 1)
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CHUNK_SCHEMA = (
    "start int, end int, digest_high long, digest_low long, seen_above boolean"
)


def remove_duplicate_chunks(
    docs: DataFrame, *, radius: int = 20, min_bytes: int = 150
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence of each.

    A chunk is a duplicate if its 128-bit digest occurs earlier in the same text or under a smaller
    `doc_id`. Chunks average `2 * radius + 1` bytes. Runs of duplicate chunks are removed only if
    they span at least `min_bytes`, which preserves short common sentences. The defaults target
    passages of 50 words or more. A passage's first and last chunks are usually retained.

    Returns `doc_id`, `n_bytes`, `n_repeated` (bytes in such runs, including first occurrences),
    `n_removed`, the removed byte `spans` and the remaining `text`. Null and empty texts produce an
    empty text. Rows with the same `doc_id`, including null, are not deduplicated against each
    other, so duplicate rows get identical results.
    """
    if radius < 3:
        raise ValueError("The radius must reach across a character: at least 3 bytes.")
    with working_tables(docs.sparkSession) as persist_result:
        fingerprint = partial(_fingerprint_chunks, radius=radius)
        chunks = materialize(
            explode_texts(keyed(docs).drop("doc_id"), fingerprint, _CHUNK_SCHEMA)
        )
        digest_stats = chunks.groupBy(_DIGEST_COLUMNS).agg(
            F.min("id").alias("owner"), count("*").alias("count")
        )
        repeated_digests = materialize(digest_stats.filter(col("count") > 1))
        with_salt_key = chunks.withColumn("place", xxhash64("id", "start"))
        hot_keys = find_hot_keys_from_counts(repeated_digests, _DIGEST_COLUMNS)
        is_duplicate = (col("id") > col("owner")) | col("seen_above")
        joined = salted_join(
            with_salt_key,
            repeated_digests,
            _DIGEST_COLUMNS,
            spread_by="place",
            hot=hot_keys,
        )
        repeated_chunks = materialize(
            joined.select(*DOC_KEY, "start", "end", is_duplicate.alias("is_copy"))
        )
        totals = merge_ranges(repeated_chunks, min_bytes).select(
            *DOC_KEY, span_bytes().alias("n_repeated")
        )
        spans = persist_result(
            totals.join(
                merge_ranges(repeated_chunks.filter("is_copy"), min_bytes),
                DOC_KEY,
                "left",
            )
        )
    return remove_spans(docs, spans).select(
        "doc_id",
        "n_bytes",
        zeroifnull("n_repeated").alias("n_repeated"),
        span_bytes().alias("n_removed"),
        "spans",
        col("kept").cast("string").alias("text"),
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + gear[byte]` at each byte, doubling the window on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < GEAR_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_bounds(text: bytes, radius: int) -> np.ndarray:
    """Return the start offset of each chunk of a UTF-8 text, followed by the end offset."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= 2 * radius + 1:
        return np.unique([0, len(data)])
    costs = gear_hashes(data[:-1]) + _COST_AFTER[data[:-1]] + _COST_BEFORE[data[1:]]
    window_mins = sliding_min(costs, radius)
    centre_costs = costs[radius:-radius]
    is_boundary = (centre_costs < window_mins[: -radius - 1]) & (
        centre_costs < window_mins[radius + 1 :]
    )
    bounds = np.concatenate(
        [[0], np.flatnonzero(is_boundary) + radius + 1, [len(data)]]
    )
    bounds = subdivide(bounds, MAX_CHUNK_RADII * radius)
    while (splits_character := _UTF8_CONTINUATION[data[bounds[:-1]]]).any():
        bounds[:-1] -= splits_character
    return bounds


def _fingerprint_chunks(text: bytes, radius: int) -> tuple[np.ndarray, ...]:
    bounds = chunk_bounds(text, radius).astype(np.int32)
    offsets = bounds.tolist()
    digests = [
        xxhash.xxh3_128_digest(text[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    first_offsets = dict(zip(reversed(digests), reversed(offsets[:-1])))
    seen_earlier = np.array([first_offsets[digest] for digest in digests]) < bounds[:-1]
    digest_halves = np.frombuffer(b"".join(digests), "<i8")
    return (
        bounds[:-1],
        bounds[1:],
        digest_halves[0::2],
        digest_halves[1::2],
        seen_earlier,
    )
