"""Queries that run the corpus operators with production settings on a directory of input tables.

The directory contains `documents.parquet` (doc_id, text), `labels.parquet` (doc_id, toxic) and
`benchmark.parquet` (item_id, text). Each query returns scalar columns: binary and array outputs
are reported as digests and counts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from cinelake.filesystem import file_size
from cinelake.llm.chunk_dedup import remove_duplicate_chunks
from cinelake.llm.decontamination import find_benchmark_items
from cinelake.llm.exact_dedup import find_exact_duplicates
from cinelake.llm.licenses.scan import scan_licenses
from cinelake.llm.near_dedup.groups import find_near_duplicates
from cinelake.llm.packing.sequences import pack_sequences
from cinelake.llm.secret_scan import PATTERNS, scan_secrets
from cinelake.llm.spans import span_bytes
from cinelake.llm.suffix_dedup.repeats import remove_repeated_strings
from cinelake.llm.token_counts import count_tokens
from cinelake.llm.toxicity.classifier import ToxicityModel, fit_toxicity
from cinelake.llm.vocabularies import resolve_tokenizer_path
from cinelake.session import default_parallelism
from cinelake.sources.tables import MIN_BYTES_TO_SPREAD, table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SCANNING_TOKENIZER = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
# Score for a licence matched only by name, relative to a full match of the licence text.
NAME_SCORE = 0.5

_ROW_GROUP_BYTES = 128 * 2**20

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table, repartitioning a single file of about one row group across all cores."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if MIN_BYTES_TO_SPREAD <= (file_size(spark, path) or 0) <= _ROW_GROUP_BYTES:
        return df.repartition(default_parallelism(spark))
    return df


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labels table, excluding the 25% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir), labels)


def with_id_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of the token ids to each packed piece."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 1024-token training sequences."""
    pieces = pack_sequences(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return with_id_checksums(pieces).drop("ids")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every repeated 200-byte substring."""
    return remove_repeated_strings(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        span_bytes().alias("n_removed"),
        _size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without previously seen chunks, and the amount removed."""
    deduplicated = remove_duplicate_chunks(read_corpus_table(spark, data_dir))
    return deduplicated.withColumn("spans", _size(col("spans"))).withColumnRenamed(
        "spans", "n_spans"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 4096-token context limit."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, matched by name (base) or text, with a confidence score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    def score_match(match: Column) -> Column:
        return when(match["is_name"], NAME_SCORE).otherwise(match["coverage"])

    name_matches = F.filter("matches", lambda match: match["is_name"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size(name_matches).alias("n_base"),
        array_min(name_matches["word"]).alias("first_word"),
        array_max(name_matches["word"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max(transform("matches", score_match)), lit(0.0)).alias("score"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", *(span[field] for field in fields))
            ),
            ",",
        )

    scanned = scan_secrets(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(SCANNING_TOKENIZER)
    )
    return scanned.select(
        "doc_id",
        *[_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation, and flag the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag whether its label was held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify any benchmark item in each document, either verbatim or with altered values."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(read_corpus_table(spark, data_dir), benchmark).drop(
        "text_hash"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using three-word shingles and a Jaccard threshold of 0.85."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicates(docs, shingle_words=3, similarity=0.85).drop(
        "text_hash"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _size(items: Column) -> Column:
    return size(items).cast("long")
