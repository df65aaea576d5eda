"""Anchor hashes that route all occurrences of a byte string to the same shard.

A window is a substring of the target length at a given offset. Its anchor is the minimum hash of
the shorter substrings it contains (a minimizer). Identical windows therefore have the same anchor,
and adjacent windows usually share an anchor and can be shuffled as a single run.
"""

import numpy as np

from cinelake.llm.arrays import combine_hashes, mix_hash, sliding_min, subdivide

ANCHOR_BYTES = 64
MAX_RUN_WINDOWS = 256

# `occurrences` is 2 if the anchor recurs within the run, which may then contain duplicate windows.
RUN_SCHEMA = "start int, windows int, anchor long, occurrences int"

_BLOCK_WINDOWS = 2**15


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `width` bytes."""
    hashed_width = 8 if width >= 8 else 1
    words = np.ndarray(
        len(data) - hashed_width + 1, f"<u{hashed_width}", data, strides=(1,)
    )
    hashes = mix_hash(words.astype(np.uint64))
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        hashed_width += step
    return hashes


def anchor_runs(text: bytes, length: int) -> list[np.ndarray]:
    """Return `RUN_SCHEMA` columns for runs that cover each `length`-byte window exactly once."""
    data = np.frombuffer(text, np.uint8)
    block_runs = [np.empty((4, 0), np.int64)]
    for offset in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        block_runs.append(
            _find_block_runs(
                data[offset : offset + _BLOCK_WINDOWS + length - 1], length, offset
            )
        )
    return list(np.concatenate(block_runs, axis=1))


def _find_block_runs(block: np.ndarray, length: int, offset: int) -> list[np.ndarray]:
    width = min(ANCHOR_BYTES, (length + 1) // 2)
    hashes = window_hashes(block, width)
    # Pack the position into the low bits, so the minimum also gives the argmin (leftmost on ties).
    position_mask = np.uint64(2 ** (_BLOCK_WINDOWS + length).bit_length() - 1)
    packed = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    positions = (sliding_min(packed, length - width + 1) & position_mask).view(np.int64)
    anchors = hashes.view(np.int64)[positions]
    change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = subdivide(
        np.concatenate([[0], change_points, [len(anchors)]]), MAX_RUN_WINDOWS
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    has_repeated_anchor = positions[starts] != positions[ends - 1]
    return [starts + offset, ends - starts, anchors[starts], 1 + has_repeated_anchor]
