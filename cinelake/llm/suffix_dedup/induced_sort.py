"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and their LCP arrays.

A suffix is S-type if it sorts before the next suffix in the text, and L-type otherwise. An S-type
suffix preceded by an L-type one is leftmost S-type (LMS). The order of the LMS suffixes determines
the order of the rest. All functions take `symbols` as non-negative signed integers terminated by
a unique 0 sentinel.
"""

import numpy as np

_MIN_WAVE, _MAX_WAVE = 2**10, 2**15


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(symbols) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms)
    # Inducing from any initial order sorts the LMS substrings (from one LMS position to the next).
    initial_order = _induce(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts], kind="stable")]
    )
    sorted_lms = initial_order[is_lms[initial_order]]
    reduced_text = _name_substrings(
        symbols, lms_starts, (np.cumsum(is_lms) - 1)[sorted_lms]
    )
    if reduced_text.max() + 1 < len(reduced_text):
        sorted_lms = lms_starts[suffix_array(reduced_text)]
    return _induce(symbols, is_s_type, sorted_lms)


def permuted_lcp(
    symbols: np.ndarray, order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the permuted longest common prefix (LCP) array and each suffix's sorted predecessor.

    If a suffix and its predecessor follow the same symbol, the LCP is one less than at the previous
    position. Only the other positions are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    starts = np.arange(len(symbols))
    ends = starts.copy()
    ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - starts, predecessors


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols has the type of its last one."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type_run = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_s_type_run, np.diff(run_ends, prepend=-1)), True)


def _induce(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_starts: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes in a forward scan, then the S-type ones in a backward scan."""
    forward_order = _scan(symbols, ~is_s_type, lms_starts)
    sentinel_index = len(symbols) - 1
    seeds = np.append(forward_order[~is_s_type[forward_order]][::-1], sentinel_index)
    return _scan(
        symbols.max() - symbols, np.append(is_s_type[:sentinel_index], False), seeds
    )[::-1]


def _scan(
    symbols: np.ndarray, induce_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Merge the suffixes in `induce_mask` into the sorted `seeds`, ahead of each bucket's seeds.

    Each scanned suffix places the suffix starting one symbol earlier in the next free slot of its
    bucket. All suffixes before the first free slot are final, so they are processed as one batch.
    """
    alphabet_size = int(symbols.max()) + 1
    free_counts = np.bincount(symbols[induce_mask], minlength=alphabet_size)
    bucket_sizes = free_counts + np.bincount(symbols[seeds], minlength=alphabet_size)
    next_slot = np.cumsum(bucket_sizes) - bucket_sizes
    order = np.full(bucket_sizes.sum(), -1)
    order[np.arange(len(seeds)) + np.cumsum(free_counts)[symbols[seeds]]] = seeds
    prev_bucket = np.roll(np.where(induce_mask, symbols, -1), 1)
    cursor = 0
    batch_size = _MIN_WAVE
    ranks = np.arange(_MAX_WAVE)
    while cursor < len(order):
        batch = order[cursor : cursor + batch_size]
        if batch[first_free := batch.argmin()] < 0:
            batch = batch[:first_free]
        cursor += len(batch)
        batch_size = min(_MIN_WAVE + 2 * len(batch), _MAX_WAVE)
        buckets = prev_bucket[batch]
        active = (buckets >= 0).nonzero()[0]
        active = active[buckets[active].argsort(kind="stable")]
        buckets = buckets[active].astype(np.intp)
        slots = (
            next_slot[buckets] + ranks[: len(buckets)] - buckets.searchsorted(buckets)
        )
        order[slots] = batch[active] - 1
        np.add.at(next_slot, buckets, 1)
    return order


def _name_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the reduced text of LMS substring ranks. `order` lists their indices in sort order."""
    starts = lms_starts[order]
    lengths = np.diff(lms_starts, append=len(symbols) - 1)[order] + 1
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    lcp = _common_prefix_lengths(
        symbols, starts[same_length], starts[same_length - 1], lengths[same_length]
    )
    is_new = np.ones(len(order), bool)
    is_new[same_length] = lcp < lengths[same_length]
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `limits` if given."""
    lengths = np.zeros(len(left), np.intp)
    active, depth = np.arange(len(left)), 0
    while len(active):
        shifted = symbols[depth:]
        active = active[shifted[left[active]] == shifted[right[active]]]
        depth += 1
        lengths[active] = depth
        if limits is not None:
            active = active[limits[active] > depth]
    return lengths
