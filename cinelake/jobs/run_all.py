"""Run raw zone ingestion, the reports and the vote totals stream in sequence."""

from pyspark.sql import DataFrame

from cinelake.jobs.raw_zone import land_catalog, read_landed_catalog
from cinelake.jobs.reports import build_reports
from cinelake.sinks.result_tables import ResultTables
from cinelake.streaming.run import StreamConfig
from cinelake.streaming.totals import start_vote_totals


def run_all(
    catalog_df: DataFrame,
    messages: DataFrame,
    raw_zone: str,
    tables: ResultTables,
    stream_config: StreamConfig,
    as_parquet: bool = False,
) -> dict[str, DataFrame]:
    """Land `catalog_df` in the raw zone, build reports from it, and aggregate the vote stream.

    A rerun overwrites the landed data and the reports, and resumes the stream. Returns the
    report tables by name once the stream terminates.
    """
    land_catalog(catalog_df, raw_zone, as_parquet)
    reports = build_reports(
        read_landed_catalog(catalog_df.sparkSession, raw_zone), tables
    )
    start_vote_totals(messages, tables, stream_config).awaitTermination()
    return reports
