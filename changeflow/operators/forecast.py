"""Forecast the daily row volume of a change feed."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    regr_slope,
    when,
    zeroifnull,
)

from changeflow.changes import COMMIT_TIME, is_deliverable
from changeflow.errors import ConfigError
from changeflow.functions.times import utc_date


def forecast_daily_rows(
    feed: DataFrame, first_day: date, last_day: date, days_ahead: int
) -> DataFrame:
    """Forecast `expected_rows` for each day after `last_day` using a linear trend with weekly seasonality.

    The fit is ordinary least squares in closed form: the slope is estimated after mean-centering
    the data by weekday, and each weekday's line passes through its own means.
    Days without rows count as 0. The window functions process only one row per calendar day.
    """
    training_days = (last_day - first_day).days + 1
    if training_days <= 7:
        raise ConfigError(
            "a trend and a weekly rhythm need more than seven days to learn from"
        )
    start = datetime.combine(first_day, time(), UTC)
    commit_ts = col(COMMIT_TIME)
    daily_counts_df = (
        feed.filter(
            is_deliverable()
            & (commit_ts >= start)
            & (commit_ts < start + timedelta(training_days))
        )
        .groupBy(datediff(utc_date(commit_ts), lit(first_day)).alias("day"))
        .count()
    )
    calendar_df = feed.sparkSession.range(training_days + days_ahead).select(
        col("id").cast("int").alias("day")
    )

    day = col("day")
    is_training_day = day < training_days
    row_count = when(is_training_day, zeroifnull("count"))
    weekday_window = Window.partitionBy(day % 7)
    centered_df = calendar_df.join(daily_counts_df, "day", "left").select(
        day,
        (day - avg(when(is_training_day, day)).over(weekday_window)).alias("offset"),
        avg(row_count).over(weekday_window).alias("level"),
        row_count.alias("rows"),
    )
    slope = centered_df.select(
        regr_slope(col("rows") - col("level"), "offset")
    ).scalar()
    return centered_df.filter(~is_training_day).select(
        date_add(lit(first_day), day).alias("forecast_date"),
        greatest(col("level") + slope * col("offset"), lit(0.0)).alias("expected_rows"),
    )
