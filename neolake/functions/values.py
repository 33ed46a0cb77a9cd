"""Parsing, validation and normalization of numbers, flags and strings from the source service."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.conventions import MAX_MESSAGE_LENGTH

_NUMBER_PATTERN = r"(?i)\A *(?:[+-]?(?:\d++\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan) *\z"


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_number_text(text: Column | str) -> Column:
    """Check whether a string is a decimal number or ``nan``, ignoring surrounding spaces. Null returns false.

    This is stricter than a cast, which also accepts ``1d``, ``0x1p3`` and ``Infinity``.
    """
    return is_true(column(text).rlike(_NUMBER_PATTERN))


def parse_number(text: Column | str) -> Column:
    """Parse a numeric string as a double, converting ``nan`` to null."""
    return F.nanvl(column(text).try_cast("double"), F.lit(None))


def finite(number: Column | str) -> Column:
    """Return the number, or null if it is infinite or NaN (which Spark sorts above infinity)."""
    return F.when(F.abs(number) < math.inf, column(number))


def finite_numbers(df: DataFrame) -> DataFrame:
    """Replace non-finite values with null in every double column."""
    return df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def is_positive(number: Column | str) -> Column:
    """Check whether the number is a valid measurement: finite and greater than zero. Null returns null."""
    number = column(number)
    return (number > 0) & (number < math.inf)


def positive(number: Column | str) -> Column:
    """Return the number if it is finite and positive, or null otherwise."""
    return F.when(is_positive(number), column(number))


def is_true(flag: Column | str) -> Column:
    """Return the flag, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def hazard_label(flag: Column | str) -> Column:
    """Map the hazard flag to ``yes``, ``no`` or ``unknown``."""
    flag = column(flag)
    return F.when(flag, "yes").when(~flag, "no").otherwise("unknown")


def clean_text(text: Column | str) -> Column:
    """Trim and lowercase a string, such as a name or an orbited body."""
    return F.lower(F.trim(text))


def is_earth(body: Column | str) -> Column:
    """Check whether the orbited body is Earth, ignoring case and surrounding spaces."""
    return clean_text(body) == "earth"


def short_message(text: Column | str) -> Column:
    """Truncate a message to the ledger's maximum length, measured in code points."""
    return F.substring(text, 1, MAX_MESSAGE_LENGTH)
