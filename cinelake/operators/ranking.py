"""Top-k selection, row numbering and order statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, shiftright

from cinelake.operators.joins import salted_join
from cinelake.operators.running import running_sum, with_preceding


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first `k` rows in sort order. Each task emits only its local top `k`."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in a new column `place`.

    Spark applies the limit on both sides of the shuffle, so even the largest group sends at most
    `k` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_k_per_group(df, keys, order_by, 1).drop("place")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number. `order_by` must not produce ties."""
    counted = with_preceding(df, [], order_by, {output_col: running_sum(lit(1))})
    return counted.withColumn(output_col, col(output_col) + 1)


def with_rank(
    df: DataFrame, score: Column, output_col: str, *, spread_by: str
) -> DataFrame:
    """Rank all rows by a non-null score, highest first. Ties share a rank and leave gaps.

    Only the distinct scores are sorted. `df` is read three times. `spread_by` is the column used
    for salting and should vary among tied rows.
    """
    scored = df.withColumn("_score", score)
    higher_counts = with_preceding(
        scored.groupBy("_score").count(),
        [],
        [desc("_score")],
        {output_col: running_sum(col("count"))},
    )
    ranks = higher_counts.select("_score", (col(output_col) + 1).alias(output_col))
    return salted_join(scored, ranks, ["_score"], spread_by=spread_by).drop("_score")


def nth_smallest(df: DataFrame, column: str, n: int) -> int:
    """Return the exact `n`-th smallest value (1-based) of a non-null 32-bit integer column.

    A histogram of the upper 16 bits locates the value's bin, and a second histogram within that bin
    locates the value. Neither can have more than 65,536 rows.
    """
    upper_bits = shiftright(column, 16)
    upper_bin, rows_below = _find_nth_row_bin(df, upper_bits, n)
    value, _ = _find_nth_row_bin(
        df.filter(upper_bits == upper_bin), col(column), n - rows_below
    )
    return value


def _find_nth_row_bin(df: DataFrame, bin_expr: Column, n: int) -> tuple[int, int]:
    """Return the bin containing the `n`-th row and the number of rows in lower bins."""
    histogram = df.groupBy(bin_expr.alias("bin")).count()
    cumulative = histogram.withColumn(
        "through", F.sum("count").over(Window.orderBy("bin"))
    )
    bin_row = cumulative.filter(col("through") >= n).orderBy("bin").first()
    return bin_row["bin"], bin_row["through"] - bin_row["count"]
