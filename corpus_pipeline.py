"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`documents`, `labels` and `benchmark` tables. Filtering stages return a subset of their input rows
and preserve all columns, regardless of name. Null texts are treated as empty, long texts are never
truncated, a null `doc_id` sorts last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinelake.llm import queries
from cinelake.llm.corpus import filter_documents, working_tables
from cinelake.llm.decontamination import find_benchmark_items
from cinelake.llm.exact_dedup import find_exact_duplicates
from cinelake.llm.near_dedup.groups import find_near_duplicates
from cinelake.llm.packing.sequences import pack_sequences
from cinelake.llm.vocabularies import resolve_tokenizer_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Duplicate rows are kept or dropped together."""
    scores_df = queries.train_toxicity_model(spark, sf_dir).score(docs)
    return filter_documents(docs, scores_df, col("score") < queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest `doc_id`."""
    return filter_documents(docs, find_exact_duplicates(docs), col("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest `doc_id` per near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return filter_documents(docs, find_near_duplicates(docs), col("kept"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Duplicate rows are kept or dropped together."""
    matches_df = find_benchmark_items(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return filter_documents(docs, matches_df, ~col("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's segments with their token IDs and positions in 1024-token sequences."""
    segments_df = pack_sequences(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return queries.with_id_checksums(segments_df)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        with working_tables(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
