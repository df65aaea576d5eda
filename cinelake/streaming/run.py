"""Checkpoint and trigger configuration for streaming queries."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinelake.scratch import scratch_scope
from cinelake.session import STATE_STORE_SETTINGS, default_settings
from cinelake.sinks.keyed_table import TableSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a single streaming query.

    checkpoint: a directory on shared storage for offsets and state. A query restarted with the
        same checkpoint resumes where it stopped.
    every: the processing-time trigger interval, such as "20 seconds", for a query that runs until
        stopped. If unset, the query processes all available input and then terminates.
    """

    checkpoint: str
    every: str | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query whose sink is already configured. Session settings are fixed at start."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with default_settings(SparkSession.active(), STATE_STORE_SETTINGS):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def each_batch(
        self,
        df: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch and its batch id.

        If `write_batch` raises, the query fails and replays that batch on restart, so
        `write_batch` must be idempotent.
        """

        def write_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, batch_id)
            logger.info(
                "Wrote batch %d of the stream at %s.", batch_id, self.checkpoint
            )

        return self.start(
            df.writeStream.outputMode(output_mode).foreachBatch(write_with_cleanup)
        )

    def upsert(
        self, aggregated_df: DataFrame, spec: TableSpec, folder: str
    ) -> StreamingQuery:
        """Start a query that upserts an aggregation's updated rows on each micro-batch."""
        table = spec.open(aggregated_df.sparkSession, folder)
        return self.each_batch(aggregated_df, "update", table.upsert)
