"""Dashboard reports, as individual queries and as end-to-end jobs.

A report's `output` is a folder, a JDBC URL, or the result of `open_tables`.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from cinelake.filesystem import join_path
from cinelake.jobs.reports import build_reports
from cinelake.jobs.run_all import run_all
from cinelake.operators.lists import arrays_to_strings
from cinelake.plans import reports
from cinelake.queries.common import (
    Destination,
    read_clean_catalog,
    resolve_job_folder,
    publish_table,
    resolve_result_tables,
    available_now_config,
)
from cinelake.sources.catalog_csv import record_cells
from cinelake.sources.tables import read_table, stream_table
from cinelake.streaming.totals import KEY_TOTALS_TABLE

# Per table, the source columns for the overview's `label`, `movie_id` and `measure`.
_OVERVIEW_COLUMNS = {
    "top_100_movies": ("name", "id", "weighted_rating"),
    "income_by_genre": ("genre", None, "avg_gross_income"),
    "directors_income": ("director_name", None, "avg_gross_income"),
    "movies_in_certificate_category": ("certificate", None, "count"),
    "highest_grossing_movies": ("genre", "id", "gross_income"),
    "lowest_grossing_movies": ("genre", "id", "gross_income"),
    "movie_duration_percentage": ("duration", None, "percentage"),
    KEY_TOTALS_TABLE: ("key", None, "total_vote_count"),
}


def top_100_movies(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the top 100 rankable movies by weighted rating.

    Weighting prevents highly rated movies with few votes from dominating. Movies with a null score
    sort last, and duplicate catalog rows are ranked separately.
    """
    top_movies = reports.get_top_movies(read_clean_catalog(spark, data_dir))
    return arrays_to_strings(publish_table("top_100_movies", top_movies, output))


def income_by_genre(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the average gross income per genre and return it in descending order.

    A genre-checked movie counts in each genre that it lists. Incomes of 0 are included in the
    average; unparseable incomes are excluded.
    """
    averages = reports.income_by_genre(read_clean_catalog(spark, data_dir))
    stored = publish_table("income_by_genre", averages, output)
    return stored.orderBy(desc_nulls_last("avg_gross_income"), "genre")


def directors_income(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the top 100 directors by the average gross income of their movies.

    Directors are grouped by id and name, but the id is not returned, so a name can appear in
    several rows. Names have no spaces, as in the clean catalog.
    """
    top_directors = reports.directors_income(read_clean_catalog(spark, data_dir))
    return publish_table("directors_income", top_directors, output)


def movies_in_certificate_category(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the clean movie count per age certificate and return it in descending order.

    Certificates outside `reports.ACCEPTED_CERTIFICATES` are treated as scraping noise and dropped.
    """
    counts = reports.count_by_certificate(read_clean_catalog(spark, data_dir))
    stored = publish_table("movies_in_certificate_category", counts, output)
    return stored.orderBy(desc("count"), "certificate")


def highest_grossing_movies(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the highest-grossing movies per genre, including ties.

    Only genre-checked movies with a known income are considered; the catalog uses 0 for unknown.
    """
    genre_rows = reports.join_genre_income_range(read_clean_catalog(spark, data_dir))
    return publish_table(
        "highest_grossing_movies", reports.get_highest_grossing(genre_rows), output
    )


def lowest_grossing_movies(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the lowest-grossing movies per genre, including ties.

    Only genre-checked movies are considered. Incomes of 0 are excluded as unknown, but negative
    incomes are included.
    """
    genre_rows = reports.join_genre_income_range(read_clean_catalog(spark, data_dir))
    return publish_table(
        "lowest_grossing_movies", reports.get_lowest_grossing(genre_rows), output
    )


def movie_duration_percentage(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Publish the percentage of clean movies per duration bucket: up to 1, 2 or 3 hours, or longer.

    Percentages are rounded to two decimals. Empty buckets are omitted.
    """
    percentages = reports.compute_duration_percentages(
        read_clean_catalog(spark, data_dir)
    )
    return publish_table("movie_duration_percentage", percentages, output)


def batch_reports_job(
    spark: SparkSession, data_dir: str, output: Destination = None
) -> DataFrame:
    """Refresh all seven dashboard tables, cleaning the catalog only once.

    Returns every row written, as `table_name`, `label`, `movie_id` and `measure`, so that runs are
    easy to inspect and compare.
    """
    tables = resolve_result_tables(spark, output)
    return _build_overview(
        build_reports(read_table(spark, data_dir, "movies_raw"), tables)
    )


def run_all_jobs(
    spark: SparkSession,
    data_dir: str,
    output: Destination = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest the CSV records, build the reports from them, and aggregate the message stream.

    The eight tables are written to `output`. The raw zone and checkpoint go to `folder`, or by
    default alongside the tables. Returns the `batch_reports_job` overview plus the stream totals.
    """
    tables = resolve_result_tables(spark, output)
    folder = resolve_job_folder(spark, tables, folder)
    report_tables = run_all(
        record_cells(read_table(spark, data_dir, "movie_csv_records")),
        stream_table(spark, data_dir, "movie_messages"),
        join_path(folder, "raw"),
        tables,
        available_now_config(folder, KEY_TOTALS_TABLE),
    )
    return _build_overview(
        {**report_tables, KEY_TOTALS_TABLE: tables.read(spark, KEY_TOTALS_TABLE)}
    )


def _build_overview(tables: dict[str, DataFrame]) -> DataFrame:
    def to_long_format(name: str) -> DataFrame:
        label_col, id_col, measure_col = _OVERVIEW_COLUMNS[name]
        return tables[name].select(
            lit(name).alias("table_name"),
            col(label_col).alias("label"),
            (col(id_col) if id_col else lit(None).cast("string")).alias("movie_id"),
            col(measure_col).cast("double").alias("measure"),
        )

    return reduce(DataFrame.union, map(to_long_format, tables))
