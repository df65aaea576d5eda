"""Incremental income totals per genre that support adding and retracting catalog rows.

Subtracting from a floating-point sum leaves rounding errors, and one extreme outlier would
permanently absorb the other values. Incomes are therefore summed as decimals, bucketed by power of
1000, so retracting a row subtracts exactly what it added.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    log10,
    nanvl,
    signum,
    try_divide,
    when,
)

from cinelake.plans import catalog
from cinelake.plans.reports import explode_genres

KEYS = ("genre", "magnitude")
COLUMNS = (
    "genre string, magnitude bigint, entries bigint, scaled_income decimal(38, 18)"
)

# Bucket for infinite incomes: a power of 1000 beyond the range of a double.
_INFINITY_MAGNITUDE = 103


def compute_deltas(raw: DataFrame, sign: int) -> DataFrame:
    """Compute the ledger deltas for adding (`sign` 1) or retracting (`sign` -1) raw rows.

    Entries without an income have a null `magnitude`.
    """
    income = col("gross_income")
    magnitude = when(income == 0, 0).when(
        income.isNotNull(),
        floor(least(log10(F.abs(income)) / 3, lit(_INFINITY_MAGNITUDE))),
    )
    scaled_income = nanvl(try_divide(income, _magnitude_scale()), signum(income))
    return (
        explode_genres(catalog.clean(raw))
        .withColumn("magnitude", magnitude)
        .select(
            *KEYS,
            lit(sign).cast("bigint").alias("entries"),
            (scaled_income * sign).cast("decimal(38, 18)").alias("scaled_income"),
        )
    )


def aggregate_balances(ledger: DataFrame) -> DataFrame:
    """Sum deltas and previous balances into one row per key."""
    return ledger.groupBy(*KEYS).agg(
        F.sum("entries").alias("entries"), F.sum("scaled_income").alias("scaled_income")
    )


def build_income_report(balances: DataFrame) -> DataFrame:
    """Return each genre's entry count, count of entries with an income, and average income.

    `balances` is the output of `aggregate_balances`.
    """
    income_count = F.sum(
        when(col("magnitude").isNotNull(), col("entries")).otherwise(0)
    )
    total_income = F.sum(col("scaled_income").cast("double") * _magnitude_scale())
    return (
        balances.filter(col("entries") != 0)
        .groupBy("genre")
        .agg(
            F.sum("entries").alias("entries"),
            income_count.alias("with_income"),
            try_divide(total_income, income_count).alias("avg_gross_income"),
        )
    )


def _magnitude_scale() -> Column:
    return F.pow(1000.0, "magnitude")
