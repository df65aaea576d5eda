"""Resample the irregular feed into a daily time series per movie."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from cinelake.functions.instants import utc_date
from cinelake.plans import feed
from cinelake.scratch import materialize


def aggregate_daily_reports(
    messages: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Count the messages with a valid vote count and keep the latest one's fields, per day.

    Returns one row per movie and UTC `day`, with the count in `messages`.
    """
    fields = ["vote_count", *fields]
    return (
        feed.parse_messages_with_movie_id(messages, fields)
        .filter(col("vote_count") >= 0)
        .groupBy("movie_id", utc_date(col("sent_at")).alias("day"))
        .agg(
            count("*").alias("messages"),
            F.max(feed.event_order_struct(*fields)).alias("newest"),
        )
        .select("movie_id", "day", "messages", "newest.*")
    )


def forward_fill_daily_metrics(messages: DataFrame) -> DataFrame:
    """Forward-fill each movie's daily metrics from its first day through the feed's last day."""
    daily_reports = materialize(
        aggregate_daily_reports(messages, ["vote_average", "popularity"])
    )
    last_day = daily_reports.agg(F.max("day")).first()[0]
    next_report_day = lead("day").over(Window.partitionBy("movie_id").orderBy("day"))
    fill_end_day = coalesce(date_sub(next_report_day, 1), lit(last_day))
    day_offsets = sequence(lit(0), datediff("until", "day"))
    return (
        daily_reports.withColumn("until", fill_end_day)
        .withColumn("age_days", explode(day_offsets))
        .select(
            "movie_id",
            date_add("day", "age_days").alias("as_of_date"),
            when(col("age_days") == 0, col("messages")).otherwise(0).alias("messages"),
            "vote_count",
            "vote_average",
            "popularity",
            "age_days",
        )
    )
