"""An as-of join that costs one sort of both inputs, regardless of key frequency on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from cinelake.operators.running import running_max, with_preceding
from cinelake.scratch import materialize


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Join each row to the latest `history` row for its key at or before its timestamp.

    The match is added as the struct `output_col`, which is null if there is none. Both inputs must
    have non-null `keys` and `time_col`. Among history rows with the same timestamp, the greatest
    by the remaining columns is used.
    """
    history_struct = struct(time_col, *history.drop(time_col, *keys).columns).alias(
        "_entry"
    )
    # A sort reads its input twice, first to sample the range partition boundaries.
    timeline = materialize(
        df.unionByName(
            history.select(*keys, time_col, history_struct), allowMissingColumns=True
        )
    )
    # The hash lets rows with the same key and timestamp be split across partitions.
    order_by = [time_col, col("_entry").isNull(), xxhash64(*timeline.columns)]
    return (
        with_preceding(
            timeline, keys, order_by, {output_col: running_max(col("_entry"))}
        )
        .filter(col("_entry").isNull())
        .drop("_entry")
    )
