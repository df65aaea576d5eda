"""Test partitioning and join strategies for keyword extraction on synthetic plot summaries."""

from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from cinelake.operators.joins import MAX_BROADCAST_BYTES, dimension_join
from cinelake.plans import keywords
from cinelake.queries.common import read_clean_catalog
from cinelake.session import default_parallelism
from tests.builders import append_parquet_file, make_movie
from tests.compare import assert_matches_sql


@pytest.fixture(
    autouse=True, params=[MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def vocabulary(request, monkeypatch):
    """Run each test with both a broadcast join and a shuffle join for the vocabulary."""
    join = partial(dimension_join, max_bytes=request.param)
    monkeypatch.setattr(keywords, "dimension_join", join)


def test_partition_size_stays_bounded_as_word_count_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keywords, "WORDS_PER_TASK", 2000, raising=False)
    plots = [
        f"sea sea ship{n % 7} port{n}" for n in range(2500 * default_parallelism(spark))
    ]
    movies = [make_movie(f"tt{n}", description=plot) for n, plot in enumerate(plots)]
    append_parquet_file(tmp_path, "movies_raw", movies)
    ranked = keywords.plot_keywords(read_clean_catalog(spark, str(tmp_path)))
    partition_totals = (
        ranked.withColumn("task", spark_partition_id())
        .groupBy("task")
        .sum("occurrences")
    )
    word_counts = [count for _, count in partition_totals.collect()]
    assert sum(word_counts) == 4 * len(plots)
    assert max(word_counts) <= 1.5 * keywords.WORDS_PER_TASK


@pytest.mark.usefixtures("as_if_large")
def test_keywords_are_independent_of_join_strategy(spark, awkward_dir):
    result = keywords.plot_keywords(read_clean_catalog(spark, awkward_dir))
    assert_matches_sql(result, "plot_keywords", awkward_dir)
