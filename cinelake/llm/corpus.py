"""Shared helpers for reading documents, building join keys and filtering on operator results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cinelake.operators.joins import dimension_join
from cinelake.scratch import materialize, scratch_scope
from cinelake.session import default_settings

# Document join key. It is never null, and distinguishes texts that share a `doc_id`.
DOC_KEY = ["id", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1

# Intermediate tables are about as large as the corpus, so compress them with zstd and clean up
# each table's shuffle files as soon as it is written.
_SPARK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text`."""
    return docs.select(_doc_id().alias("doc_id"), sanitized_text().alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, the `DOC_KEY` columns and the sanitized `text`."""
    return docs.select(
        _doc_id().alias("doc_id"),
        _non_null_id(),
        _text_hash(),
        sanitized_text().alias("text"),
    )


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` configured for corpus-sized intermediate tables."""
    with default_settings(spark, _SPARK_SETTINGS), scratch_scope(
        spark
    ) as persist_result:
        yield persist_result


def filter_documents(
    docs: DataFrame, results: DataFrame, condition: Column
) -> DataFrame:
    """Return the rows of `docs`, with all columns, whose row in `results` satisfies `condition`.

    `results` is an operator's output for `docs`, including `doc_id` and `text_hash`. If only some
    of the rows with the same id and text satisfy the condition, exactly one is kept.
    """
    flags_by_key = results.groupBy(_non_null_id(), "text_hash").agg(
        bool_and(condition).alias("all_stay"), bool_or(condition).alias("one_stays")
    )
    failing_keys = materialize(flags_by_key.filter(~col("all_stay")))
    keyed_docs = docs.select(_non_null_id(), _text_hash(), struct("*").alias("row"))
    filtered = dimension_join(
        keyed_docs, failing_keys.select(DOC_KEY), DOC_KEY, "left_anti"
    )
    dedup_keys = failing_keys.filter("one_stays").select(DOC_KEY)
    if not dedup_keys.isEmpty():
        filtered = filtered.unionByName(
            dimension_join(keyed_docs, dedup_keys, DOC_KEY, "left_semi").dropDuplicates(
                DOC_KEY
            )
        )
    return filtered.select("row.*")


def _doc_id() -> Column:
    return col("doc_id").cast("long")


def _non_null_id() -> Column:
    return coalesce(_doc_id(), lit(_NULL_ID_SENTINEL)).alias("id")


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")
