"""Tokenising documents and assigning their pieces to sequences.

The plan depends only on the length histogram. Each piece is assigned by its rank among pieces of
the same length: its index within its partition, plus the count in all preceding partitions.
Ranking therefore avoids sorting the pieces, however many have the same length.
"""

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from cinelake.llm.arrays import binary_array, subdivide
from cinelake.llm.corpus import select_texts, working_tables
from cinelake.llm.packing.encoder import ID_TYPE, word_encoder
from cinelake.llm.packing.plan import Slot, plan_layouts, assign_slots
from cinelake.llm.tasks import map_partitions, slice_batches
from cinelake.llm.vocabularies import broadcast_file
from cinelake.operators.joins import dimension_join

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, partition int, number long"


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, *, window: int = 1024, end_id: int = 0
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of at most `window` tokens.

    `tokenizer_path` is the JSON file of a byte-level BPE tokenizer. Documents are split only at
    multiples of `window`. Returns one row per piece: `doc_id`, its `start` and `length` within the
    document's `doc_tokens`, its `ids` as little-endian 32-bit integers, its `sequence_id` and its
    `offset` in that sequence. Sequences are numbered from 0, and filled from offset 0 without gaps.

    A null or empty text yields only `end_id`. Every row is packed, including duplicates and rows
    with a null id. Pieces of the same length are assigned in input order.
    """
    spark = docs.sparkSession
    with working_tables(spark) as persist:
        pieces = persist(
            _tokenize_into_pieces(
                select_texts(docs),
                broadcast_file(spark, tokenizer_path),
                window,
                end_id,
            )
        )
        running_total = F.sum("count").over(
            Window.partitionBy("length").orderBy("partition")
        )
        counts = pieces.groupBy("partition", "length").count()
        counts = persist(counts.withColumn("earlier", running_total - col("count")))
    histogram = dict(counts.groupBy("length").sum("count").collect())
    slots = spark.createDataFrame(
        list(assign_slots(plan_layouts(histogram, window))),
        ", ".join(f"{name} long" for name in Slot._fields),
    )
    ranked = dimension_join(pieces, counts.drop("count"), ["partition", "length"])
    rank = col("earlier") + col("number")
    assigned = ranked.join(broadcast(slots), "length").filter(
        (rank >= col("first_rank")) & (rank < col("end_rank"))
    )
    return assigned.withColumn("turn", rank - col("first_rank")).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        expr("first_sequence + turn DIV per_sequence").alias("sequence_id"),
        expr("first_offset + turn % per_sequence * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces by `sequence_id` into concatenated `ids`, with `offsets` and `doc_ids`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        token_ids.alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        sorted_pieces["doc_id"].alias("doc_ids"),
    )


def _tokenize_into_pieces(
    texts: DataFrame, tokenizer: Broadcast, window: int, end_id: int
) -> DataFrame:
    def tokenize_partition(batches):
        partition_id = TaskContext.get().partitionId()
        length_counters = defaultdict(count)
        for batch in slice_batches(batches):
            ids, bounds = word_encoder(tokenizer.value).encode(batch["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            piece_bounds = subdivide(bounds, window)
            doc_indices, lengths = np.searchsorted(
                bounds, piece_bounds[:-1], side="right"
            ) - 1, np.diff(piece_bounds)
            yield [
                batch["doc_id"].take(doc_indices),
                piece_bounds[:-1] - bounds[doc_indices],
                lengths,
                np.diff(bounds)[doc_indices],
                binary_array(ids, piece_bounds * ID_TYPE.itemsize),
                np.full(len(doc_indices), partition_id),
                [next(length_counters[length]) for length in lengths.tolist()],
            ]

    return map_partitions(texts, tokenize_partition, _PIECE_SCHEMA)
