"""Exact SentencePiece token counts, with very large documents split across tasks.

Long texts are encoded in overlapping chunks, and adjacent chunks are spliced at a token that both
produce at the same offset. One shared token guarantees a correct splice: under byte-pair encoding,
a token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
its own text, and every pair in the spliced sequence is an adjacent pair in one of the chunks. If
adjacent chunks share no token, as in a long run of one letter, the document is rechunked with a
larger overlap.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    ceil,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    isnull,
    lag,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    substring,
    transform,
    when,
)

from cinelake.llm.corpus import DOC_KEY, keyed, working_tables
from cinelake.llm.tasks import Columns, map_texts
from cinelake.llm.vocabularies import broadcast_file
from cinelake.operators.joins import dimension_join
from cinelake.scratch import materialize

OVERLAP_GROWTH_FACTOR = 16


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count each text's tokens with a SentencePiece BPE model, excluding BOS and EOS tokens.

    Counts match encoding the whole text at once, regardless of chunk and overlap size. Returns
    `doc_id`, `n_bytes` and `n_tokens` for every row, including duplicate rows and null ids. Null
    and empty texts have zero tokens.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and no longer than a chunk.")
    model = broadcast_file(docs.sparkSession, model_path)
    texts = keyed(docs)
    is_long = length("text") > chunk_chars + overlap_chars
    with working_tables(docs.sparkSession) as persist_result:
        long_texts = texts.filter(is_long).drop("doc_id")
        long_counts = persist_result(
            _count_in_chunks(long_texts, model, chunk_chars, overlap_chars)
        )
    short_texts = texts.withColumns(
        {
            "n_bytes": octet_length("text").cast("long"),
            "text": when(is_long, "").otherwise(col("text")),
        }
    )
    short_counts = map_texts(
        short_texts,
        lambda batch: [_load_encoder(model.value).count(batch)],
        "whole long",
    )
    return dimension_join(short_counts, long_counts, DOC_KEY, "left").select(
        "doc_id", "n_bytes", coalesce("n_tokens", "whole").alias("n_tokens")
    )


def _count_in_chunks(
    texts: DataFrame, model: Broadcast, step: int, overlap: int
) -> DataFrame:
    """Return `n_tokens` per distinct text. Retries terminate as the overlap outgrows any text."""
    encoded = map_texts(
        _chunks(texts, step, overlap).dropDuplicates([*DOC_KEY, "index"]),
        lambda chunks: _load_encoder(model.value).describe(chunks, step, overlap),
        "tokens long, head array<long>, tail array<long>",
    )
    counts = materialize(_merge_chunk_counts(encoded))
    unaligned_keys = counts.filter(isnull("n_tokens")).select(DOC_KEY)
    if unaligned_keys.isEmpty():
        return counts
    retry_texts = materialize(
        dimension_join(texts, unaligned_keys, DOC_KEY, "left_semi")
    )
    next_overlap = overlap * OVERLAP_GROWTH_FACTOR
    return counts.dropna().union(
        _count_in_chunks(retry_texts, model, max(step, next_overlap), next_overlap)
    )


def _chunks(texts: DataFrame, step: int, overlap: int) -> DataFrame:
    """Split texts into chunks that start every `step` characters and overlap by `overlap`."""
    blocks = regexp_extract_all("text", lit(f"(?s).{{1,{step}}}+"), 0)
    split_texts = texts.select(
        *DOC_KEY, length("text").alias("chars"), blocks.alias("blocks")
    )
    chunks = transform(
        "blocks",
        lambda block, i: concat_ws(
            "", block, substring(get("blocks", i + 1), 1, overlap)
        ),
    )
    # Skip the last block if the previous chunk's overlap fully covers it.
    num_chunks = greatest(ceil((col("chars") - overlap) / step), lit(1)).cast("int")
    return split_texts.select(
        *DOC_KEY, posexplode(F.slice(chunks, 1, num_chunks)).alias("index", "text")
    )


def _merge_chunk_counts(encoded: DataFrame) -> DataFrame:
    """Return each text's `n_tokens`, or null if any two adjacent chunks share no token."""
    overlaps = encoded.withColumn(
        "tail", lag("tail").over(Window.partitionBy(DOC_KEY).orderBy("index"))
    )
    splice_token = get(array_intersect("tail", "head"), 0)
    # Count the left chunk up to the splice token and the right chunk from there on.
    overcount = (
        size("tail")
        - array_position("tail", splice_token)
        + array_position("head", splice_token)
    )
    net_tokens = col("tokens") - when(col("index") == 0, 0).otherwise(overcount)
    total = when(F.count("own") == F.count("*"), F.sum("own"))
    return (
        overlaps.withColumn("own", net_tokens)
        .groupBy(DOC_KEY)
        .agg(total.alias("n_tokens"))
    )


class _Encoder:
    """A SentencePiece model with a lookup of how many characters start in each token."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._widths = np.array(
            [self._width(token_id) for token_id in range(len(self._model))]
        )

    def count(self, texts: pa.Array) -> list[int]:
        """Return the number of tokens in each text."""
        return [len(self._model.encode(text)) for text in texts.to_pylist()]

    def describe(self, chunks: pa.Array, step: int, overlap: int) -> Columns:
        """Return each chunk's token count and the tokens in its head and tail overlaps."""
        summaries = [
            self._describe(chunk, step, overlap) for chunk in chunks.to_pylist()
        ]
        return [list(column) for column in zip(*summaries)]

    def _describe(
        self, chunk: str, step: int, overlap: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        ids = np.array(self._model.encode(chunk), np.int64)
        widths = self._widths[ids]
        # The model prepends a space. Any further normalization makes the offsets unreliable.
        starts = np.cumsum(widths) - widths - 1
        has_valid_offset = (
            (widths > 0) & (starts >= 0) & (widths.sum() == len(chunk) + 1)
        )
        head = np.where(has_valid_offset, starts << 32 | ids, -1)[starts < overlap]
        tail = np.where(has_valid_offset, (starts - step) << 32 | ids, -2)[
            starts >= step
        ]
        return len(ids), head, tail

    def _width(self, token_id: int) -> int:
        piece = self._model.id_to_piece(token_id)
        if self._model.is_byte(token_id):
            return int(not 0x80 <= int(piece.strip("<>"), 16) <= 0xBF)
        return 0 if self._model.is_unknown(token_id) else len(piece)


@lru_cache(maxsize=1)
def _load_encoder(model: bytes) -> _Encoder:
    return _Encoder(model)
