"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, unix_micros

from cinelake.functions.instants import to_microseconds


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` apart.

    `aggregations` are computed over each merged group. Each key is processed by a single task, so
    pre-aggregate events to one interval per key and time bucket of length `max_gap`. The number of
    intervals per key then depends on the time span rather than the event count.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = unix_micros(start_col) - unix_micros(prev_max_end) > to_microseconds(
        max_gap
    )
    return (
        intervals.withColumn("_after_gap", exceeds_gap)
        .withColumn("_gaps", count_if("_after_gap").over(window))
        .groupBy(*keys, "_gaps")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregations
        )
        .drop("_gaps")
    )
