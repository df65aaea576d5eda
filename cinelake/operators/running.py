"""Running sums and maxima over groups of any size.

A plain window sorts each group in a single task. Here the rows are split into range partitions of
roughly equal size, regardless of group boundaries. Each partition evaluates its own window, and a
group that spans several partitions carries over the aggregate from its preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
)

from cinelake.scratch import materialize
from cinelake.session import shuffle_partitions


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be combined with `merge`."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum of the non-null values, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum, which is null if there are no values.

    Pass a struct that starts with the sort key to get the previous row, as with `lag`.
    """
    return RunningAggregate(value, F.max, greatest)


def with_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add one column per aggregate, computed over the preceding rows in the same group.

    The current row is excluded. Key values must not be null; empty `keys` treats all rows as one
    group. The order of rows that tie on `order_by` is nondeterministic.
    """
    # Range boundaries are sampled, so materialize the partition ids before using them.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_rows = _preceding_rows_frame(
        Window.partitionBy("_slice", *keys).orderBy(*order_by)
    )
    partials = partitioned.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    ).withColumns(
        {
            name: agg.aggregate(agg.value).over(preceding_rows)
            for name, agg in aggregates.items()
        }
    )
    merged_cols = [
        agg.merge(col(f"_carried_{name}"), col(name)).alias(name)
        for name, agg in aggregates.items()
    ]
    carryover = broadcast(_compute_carryover_totals(partitioned, keys, aggregates))
    return partials.join(carryover, [*keys, "_slice"], "left").select(
        *df.columns, *merged_cols
    )


def _compute_carryover_totals(
    partitioned: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Aggregate each group over its preceding partitions.

    Returns at most one row per partition, since only its first group can start in an earlier one.
    """
    totals = partitioned.groupBy(*keys, "_slice").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_partitions = _preceding_rows_frame(
        Window.partitionBy(*keys).orderBy("_slice")
    )
    carryover = totals.select(
        *keys,
        "_slice",
        count("_slice").over(preceding_partitions).alias("_earlier"),
        *[
            agg.aggregate(col(name))
            .over(preceding_partitions)
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    return carryover.filter(col("_earlier") > 0)


def _preceding_rows_frame(window):
    return window.rowsBetween(Window.unboundedPreceding, -1)
