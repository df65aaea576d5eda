"""Utilities for merging byte ranges and removing them from documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    size,
    struct,
    transform,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from cinelake.llm.corpus import DOC_KEY, keyed
from cinelake.llm.tasks import map_partitions, slice_batches
from cinelake.operators.joins import hybrid_broadcast_join


def merge_ranges(ranges: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into `spans` of at least `min_bytes`.

    `ranges` must have the `DOC_KEY` columns, `start` and `end`. The data collected per document is
    bounded by that document's length.
    """

    def merge_partition(batches):
        for batch in batches:
            spans = [
                _merge_document_ranges(doc_ranges.values, min_bytes)
                for doc_ranges in batch["ranges"]
            ]
            yield [*batch.select(DOC_KEY).columns, spans]

    ranges_by_doc = ranges.groupBy(DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("ranges")
    )
    schema = "id long, text_hash long, spans array<struct<start: long, end: long>>"
    return map_partitions(ranges_by_doc, merge_partition, schema).filter(
        size("spans") > 0
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, the `spans` columns and remaining bytes (`kept`)."""
    # A large fraction of any corpus has spans, so use a shuffle join rather than a broadcast.
    joined = hybrid_broadcast_join(keyed(docs), spans, DOC_KEY, "left").drop(*DOC_KEY)
    joined = joined.withColumns(
        {
            "n_bytes": octet_length("text").cast("long"),
            "spans": coalesce("spans", array()),
            "text": col("text").cast("binary"),
        }
    )
    schema = StructType(
        [*joined.drop("text").schema, StructField("kept", BinaryType())]
    )
    cleaned = map_partitions(joined, _remove_spans_from_batches, schema)
    return cleaned.select("doc_id", "n_bytes", *spans.drop(*DOC_KEY).columns, "kept")


def span_bytes() -> Column:
    """Return the total number of bytes in a document's `spans`."""
    lengths = transform("spans", lambda span: span["end"] - span["start"])
    return aggregate(lengths, lit(0).cast("long"), lambda total, length: total + length)


def _merge_document_ranges(ranges, min_bytes: int) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(
        zip(*(field.to_numpy().tolist() for field in ranges.flatten()))
    ):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(start, end) for start, end in merged if end - start >= min_bytes]


def _remove_spans_from_batches(batches):
    for batch in slice_batches(batches):
        cleaned_texts = list(
            map(
                _bytes_outside_spans,
                batch["text"].to_pylist(),
                batch["spans"].to_pylist(),
            )
        )
        yield [*batch.drop_columns("text").columns, cleaned_texts]


def _bytes_outside_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))
