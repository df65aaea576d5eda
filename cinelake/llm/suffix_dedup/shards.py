"""Duplicate window detection within the segments of a shard.

A segment is the text covered by a run of windows. Segments must be sorted by `group`, and a shard
consists of one or more complete groups.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.arrays import byte_view
from cinelake.llm.corpus import DOC_KEY
from cinelake.llm.suffix_dedup.anchors import window_hashes
from cinelake.llm.suffix_dedup.induced_sort import permuted_lcp, suffix_array
from cinelake.llm.tasks import Columns, slice_batches

SHARD_BYTES = 3 * 2**19

# A null anchor marks a confirmed duplicate run. Other runs still need a cross-shard comparison.
MATCH_SCHEMA = "id long, text_hash long, start int, windows int, anchor long"

_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def search_shards(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[Columns]:
    """Search each shard of a partition for duplicates and yield `MATCH_SCHEMA` columns."""
    for segments in _iter_shards(batches):
        shard = _Shard(segments, length)
        yield shard.copied_segments()
        yield shard.repeated_runs()
        if pc.any(segments["crowded"]).as_py():
            yield shard.delegates()


def _iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in slice_batches(batches):
        groups = batch["group"].to_numpy()
        last_group_start = np.searchsorted(groups, groups[-1])
        if (
            last_group_start
            and sum(chunk["text"].nbytes for chunk in [*buffer, batch]) >= SHARD_BYTES
        ):
            yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
            buffer = [batch.slice(last_group_start)]
        else:
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


class _Shard:
    """A suffix array over a shard's distinct segments, each followed by a separator."""

    def __init__(self, segments: pa.RecordBatch, length: int):
        self._segments, self._length = segments, length
        encoded = segments["text"].dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        _, self._first_rows, counts = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        self._is_copied = (counts[segment_ids] > 1) | self._column("row_is_repeated")

        data, offsets = byte_view(encoded.dictionary)
        delimited = np.insert(
            data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        self._symbols = np.append(delimited, np.int16(_END))
        self._starts = offsets[:-1] + np.arange(len(counts))
        is_window_start = np.ones(len(self._symbols), bool)
        is_window_start[
            np.add.outer(self._starts + np.diff(offsets), -np.arange(length))
        ] = False
        is_window_start[-1] = False

        lcp, predecessors = permuted_lcp(self._symbols, suffix_array(self._symbols))
        matches_predecessor = is_window_start & (lcp >= length)
        self._is_first_of_equals = is_window_start & ~matches_predecessor
        self._is_repeated = matches_predecessor.copy()
        self._is_repeated[predecessors[matches_predecessor]] = True

    def copied_segments(self) -> Columns:
        """Return the runs whose entire segment occurs more than once."""
        rows = np.flatnonzero(self._is_copied)
        return self._findings(rows, 0, self._column("windows")[rows])

    def repeated_runs(self) -> Columns:
        """Return the runs of duplicate windows within segments that occur only once."""
        boundaries = np.flatnonzero(np.diff(self._is_repeated, prepend=False))
        rows, offsets = self._locate(boundaries[0::2])
        window_counts = boundaries[1::2] - boundaries[0::2]
        is_unique = ~self._is_copied[rows]
        return self._findings(
            rows[is_unique], offsets[is_unique], window_counts[is_unique]
        )

    def delegates(self) -> Columns:
        """Return one representative per distinct window of a salted anchor, keyed by its hash."""
        positions = np.flatnonzero(self._is_first_of_equals)
        rows, offsets = self._locate(positions)
        is_salted = self._column("crowded")[rows]
        hashes = window_hashes(self._symbols.astype(np.uint8), self._length)
        anchors = hashes.view(np.int64)[positions[is_salted]]
        return self._findings(
            rows[is_salted], offsets[is_salted], np.ones_like(anchors), anchors
        )

    def _column(self, name: str) -> np.ndarray:
        return self._segments[name].to_numpy(zero_copy_only=False)

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each symbol position to its segment's first row and its offset in that segment."""
        segment_ids = np.searchsorted(self._starts, positions, side="right") - 1
        return self._first_rows[segment_ids], positions - self._starts[segment_ids]

    def _findings(self, rows, offsets, window_counts, anchors=None) -> Columns:
        keys = self._segments.select(DOC_KEY).take(rows).columns
        anchors = pa.nulls(len(rows), pa.int64()) if anchors is None else anchors
        return [*keys, self._column("start")[rows] + offsets, window_counts, anchors]
