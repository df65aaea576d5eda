"""Exact deduplication by recipes of content-defined chunks, in built-in functions only.

A text is cut into chunks after those sentences whose hash meets a condition. Each distinct chunk
crosses the network once, to verify that its digest stands for no other chunk. From then on a
document is its recipe, the ordered list of its chunks' identifiers, about a hundredth of its size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cinelake.llm.corpus import DOC_KEY, keyed, working_tables
from cinelake.operators.joins import (
    dimension_join,
    find_hot_keys_from_counts,
    salted_join,
)
from cinelake.scratch import materialize

SENTENCES_PER_CHUNK = 16

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
# Up to a sentence mark, or else 256 characters. The matches of this pattern cover any text.
_SENTENCE_PATTERN = "[^.!?。]{1,256}+[.!?。]?|[.!?。]"
_FINGERPRINT_COLUMNS = ["digests", "variants"]


def find_exact_duplicates(docs: DataFrame, *, digest_bits: int = 64) -> DataFrame:
    """Group the texts that are equal once each run of ASCII whitespace is a single space.

    Returns `doc_id`, the `keep_id` of the group's row that stays, `group_size`, `kept`, the
    `text_sha256` of the normalised text, and `text_hash` for `keep_documents`. The smallest
    `doc_id` stays. Exactly one row of a group is `kept`, also among repeated rows and tied or null
    ids. Null and empty texts form one group. The result is exact at any `digest_bits`: fewer bits
    only make more chunks need a variant number.
    """
    chunked = _normalize_and_chunk(keyed(docs))

    def digest(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - digest_bits)

    with working_tables(docs.sparkSession) as keep:
        # The row numbers only break ties. They are stored before they are used.
        listed = materialize(
            chunked.select(
                "doc_id",
                *DOC_KEY,
                monotonically_increasing_id().alias("row"),
                sha2("text", 256).alias("text_sha256"),
                transform("chunks", digest).alias("digests"),
            )
        )
        # An outer generator keeps the optimizer from chunking once more just to test for emptiness.
        chunks = chunked.select(
            *DOC_KEY, posexplode_outer("chunks").alias("position", "chunk")
        )
        recipes = _with_variants(
            listed, chunks.withColumn("digest", digest(col("chunk")))
        )
        return keep(_compare(recipes))


def _normalize_and_chunk(texts: DataFrame) -> DataFrame:
    """Normalise `text`, and add its `chunks`. There is always at least one, which may be empty."""
    split = texts.withColumn(
        "text", regexp_replace("text", _WHITESPACE_PATTERN, " ")
    ).withColumn("sentences", regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0))

    def cut_after(sentence: Column, index: Column) -> Column:
        return when(xxhash64(sentence) % SENTENCES_PER_CHUNK == 0, index + 1)

    def chunk(start: Column, end: Column) -> Column:
        return array_join(F.slice("sentences", start + 1, end - start), "")

    cut = split.withColumn("cuts", array_compact(transform("sentences", cut_after)))
    starts = array_prepend("cuts", 0)
    ends = array_append("cuts", size("sentences"))
    return cut.withColumn("chunks", zip_with(starts, ends, chunk))


def _with_variants(listed: DataFrame, chunks: DataFrame) -> DataFrame:
    """Add `variants`: for each digest in a list that different chunks share, which one is meant."""
    distinct = chunks.select("digest", "chunk").distinct()
    by_digest = distinct.groupBy("digest").count()
    ambiguous = materialize(by_digest.filter(col("count") > 1).select("digest"))
    if ambiguous.isEmpty():
        return listed.withColumn("variants", array().cast("array<int>"))
    uses = materialize(dimension_join(chunks, ambiguous, ["digest"]))
    number = row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    numbered = uses.select("digest", "chunk").distinct().withColumn("variant", number)
    in_order = sort_array(collect_set(struct("position", "variant")))
    variants = (
        salted_join(uses, numbered, ["digest", "chunk"], spread_by="id")
        .groupBy(DOC_KEY)
        .agg(in_order["variant"].alias("variants"))
    )
    joined = dimension_join(listed, materialize(variants), DOC_KEY, "left")
    return joined.withColumn("variants", coalesce("variants", array()))


def _compare(recipes: DataFrame) -> DataFrame:
    precedence = struct(*DOC_KEY, "row", "doc_id")
    groups = recipes.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min(precedence).alias("first"), count("*").alias("count")
    )
    copied = materialize(groups.filter(col("count") > 1))
    joined = salted_join(
        recipes,
        copied,
        _FINGERPRINT_COLUMNS,
        "left",
        spread_by="row",
        hot=find_hot_keys_from_counts(copied, _FINGERPRINT_COLUMNS),
    )
    first = coalesce("first", precedence)
    return joined.select(
        "doc_id",
        first["doc_id"].alias("keep_id"),
        coalesce("count", lit(1)).alias("group_size"),
        (first["row"] == col("row")).alias("kept"),
        "text_sha256",
        "text_hash",
    )
