"""Batch job that cleans the raw catalog once and overwrites the seven dashboard tables."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from cinelake.plans import catalog, reports
from cinelake.scratch import materialize, scratch_scope
from cinelake.sinks.result_tables import ResultTables

_UNUSED_COLUMNS = ("stars_id", "stars_name", "description")


def build_reports(raw_df: DataFrame, tables: ResultTables) -> dict[str, DataFrame]:
    """Overwrite all report tables and return them by name. A failed write fails the job."""
    spark, futures = raw_df.sparkSession, {}
    # Each report ends in a few small tasks, so running them concurrently improves utilization.
    with scratch_scope(spark), ThreadPoolExecutor() as pool:

        def submit_write(name: str, df: DataFrame) -> None:
            futures[name] = pool.submit(
                inheritable_thread_target(spark)(tables.replace), name, df
            )

        movies_df = materialize(catalog.clean(raw_df).drop(*_UNUSED_COLUMNS))
        submit_write("top_100_movies", reports.get_top_movies(movies_df))
        submit_write("income_by_genre", reports.income_by_genre(movies_df))
        submit_write("directors_income", reports.directors_income(movies_df))
        submit_write(
            "movies_in_certificate_category", reports.count_by_certificate(movies_df)
        )
        submit_write(
            "movie_duration_percentage", reports.compute_duration_percentages(movies_df)
        )
        genre_entries_df = reports.join_genre_income_range(movies_df)
        submit_write(
            "highest_grossing_movies", reports.get_highest_grossing(genre_entries_df)
        )
        submit_write(
            "lowest_grossing_movies", reports.get_lowest_grossing(genre_entries_df)
        )
    return {name: future.result() for name, future in futures.items()}
