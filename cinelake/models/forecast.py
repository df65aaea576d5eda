"""Forecast each movie's vote count for the next few days.

Vote counts grow roughly linearly. A movie's daily rate is its vote gain over the observed period,
smoothed towards a prior: the typical rate for a movie with that many votes, estimated from all
movies.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    greatest,
    lit,
    log1p,
    max_by,
    min_by,
    percentile_approx,
    try_divide,
    unix_date,
    zeroifnull,
)

from cinelake.plans.series import aggregate_daily_reports
from cinelake.scratch import materialize

FORECAST_DAYS = 3
# Weight of the prior rate, in equivalent days of a movie's own history.
_PRIOR_DAYS = 2.0
_SECONDS_PER_DAY = timedelta(days=1).total_seconds()


def forecast_votes(messages: DataFrame, start_date: date) -> DataFrame:
    """Forecast daily vote counts for movies seen before `start_date`, with actuals where known."""
    epoch_days = col("sent_at").cast("double") / _SECONDS_PER_DAY
    reports = materialize(
        aggregate_daily_reports(messages).withColumn("moment", epoch_days)
    )
    history = reports.filter(col("day") < start_date)
    last_votes = max_by("vote_count", "day")
    movie_stats = materialize(
        history.groupBy("movie_id").agg(
            last_votes.alias("last_votes"),
            (last_votes - min_by("vote_count", "day")).alias("gained"),
            F.max("moment").alias("last_moment"),
            (F.max("moment") - F.min("moment")).alias("observed"),
            avg(col("moment") - unix_date("day")).alias("time_of_day"),
        )
    )
    smoothed_votes = col("last_votes") + 1.0
    median_growth, time_of_day = movie_stats.agg(
        zeroifnull(
            percentile_approx(
                try_divide(col("gained") / smoothed_votes, "observed"), 0.5
            )
        ),
        avg("time_of_day"),
    ).first()

    daily_rate = (col("gained") + _PRIOR_DAYS * median_growth * smoothed_votes) / (
        col("observed") + _PRIOR_DAYS
    )
    days_ahead = unix_date("day") + lit(time_of_day) - col("last_moment")
    forecast_dates = [
        start_date + timedelta(days=offset) for offset in range(FORECAST_DAYS)
    ]
    return (
        movie_stats.withColumn("day", explode(lit(forecast_dates)))
        .join(reports, ["movie_id", "day"], "left")
        .select(
            "movie_id",
            col("day").alias("forecast_date"),
            "last_votes",
            col("vote_count").alias("actual_votes"),
            greatest(col("last_votes") + daily_rate * days_ahead, lit(0.0)).alias(
                "predicted_votes"
            ),
        )
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and of a no-change baseline."""

    def mean_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("actual_votes")))

    return forecast.agg(
        lit("mean_log_error").alias("metric"),
        count("actual_votes").alias("held_out_counts"),
        mean_log_error("predicted_votes").alias("model"),
        mean_log_error("last_votes").alias("baseline"),
    )
