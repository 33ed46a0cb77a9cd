"""Date and calendar helpers. Staging tables store dates as strings, which may not be valid dates."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.functions.values import column

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def valid_day(text: Column | str) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null unless it is a valid date in year 1 or later."""
    text = column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_of(text: Column | str) -> Column:
    """Return the ``YYYY-MM`` prefix of a valid date string, or ``invalid`` otherwise."""
    return F.when(valid_day(text).isNotNull(), F.substring(text, 1, 7)).otherwise(
        "invalid"
    )


def within(day: Column | str, date_range: Days) -> Column:
    """Check whether a date is within the inclusive range."""
    return column(day).between(date_range.first, date_range.last)


def date_text_within(text: Column | str, date_range: Days) -> Column:
    """Check whether a date string is within the range, using string literals to allow predicate pushdown."""
    return column(text).between(
        date_range.first.isoformat(), date_range.last.isoformat()
    )


def timestamp(utc_time: datetime) -> Column:
    """Convert a naive UTC datetime to a literal that is independent of the session time zone."""
    return F.lit(utc_time.isoformat()).cast("timestamp_ntz")


def loaded_since(utc_time: datetime) -> Column:
    """Check whether a staged row was loaded by a run that started at or after ``utc_time``."""
    return F.col("run_created_d") >= timestamp(utc_time)


def calendar(
    spark: SparkSession, date_range: Days, column_name: str = "day", step: int = 1
) -> DataFrame:
    """Build a date spine with one row for every ``step``-th day of the range."""
    offsets = spark.range(0, date_range.count, step, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(date_range.first), F.col("id").cast("int")).alias(column_name)
    )


def over_calendar(period_column: str) -> WindowSpec:
    """Return an unpartitioned cumulative window for data already aggregated to one row per day, week or month.

    The calendar bounds the row count regardless of data volume, so a single partition is safe. For running
    aggregates over an unbounded number of rows, use :func:`neolake.operators.with_preceding`.
    """
    return Window.orderBy(period_column).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
