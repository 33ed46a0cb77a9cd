"""Constants and conventions shared by the API, the control tables and the jobs."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

# API limits and daily schedule settings.
FIRST_DAY = date(2015, 9, 7)
WINDOW_DAYS = 7
PAGE_SIZE = 100
PAGES_PER_BATCH = 3
SCHEDULE_TIMEZONE = "CET"

# Minimum diameter and maximum miss distance for an object to be considered potentially hazardous.
HAZARD_DIAMETER_M = 140
HAZARD_DISTANCE_KM = 7_500_000

# Parameter table keys and values.
MODE_PARAM = "EXECUTION_MODE"
REFRESH_PARAM = "s_full_refresh_date_ts"
FULL = "FULL"
DELTA = "DELTA"

# Ledger-only modes. These runs process whatever data has landed, so they do not advance the high-water mark.
STREAM = "STREAM"
BACKFILL = "BACKFILL"

# Run ledger job names, statuses and messages.
DAILY_LOAD = "DAILY_LOAD"
CATALOG_LOAD = "CATALOG_LOAD"
IN_PROGRESS = "IN PROGRESS"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
DAILY_MESSAGE = "Daily load execution"
CATALOG_MESSAGE = "Legacy load successful"
MAX_MESSAGE_LENGTH = 200


@dataclass(frozen=True)
class Days:
    """An inclusive date range, which is empty if ``first`` is after ``last``.

    ``only_months`` restricts the range to the given ``YYYY-MM`` months, allowing tables to prune the others.
    """

    first: date
    last: date
    only_months: frozenset[str] | None = None

    @classmethod
    def through(cls, last: date) -> "Days":
        """Return the range from the first day of the feed through ``last``."""
        return cls(FIRST_DAY, last)

    @classmethod
    def covering(cls, days: Collection[str]) -> "Days":
        """Return the smallest range covering the given ``YYYY-MM-DD`` dates, restricted to their months."""
        if not days:
            return cls(date.max, date.min)
        return cls(
            date.fromisoformat(min(days)),
            date.fromisoformat(max(days)),
            frozenset(day[:7] for day in days),
        )

    @property
    def count(self) -> int:
        """The number of days in the range."""
        return max((self.last - self.first).days + 1, 0)

    @property
    def months(self) -> frozenset[str]:
        """The months in the range as ``YYYY-MM``, or ``only_months`` if set."""
        if self.only_months is not None:
            return self.only_months
        first_month, last_month = (
            12 * day.year + day.month - 1 for day in (self.first, self.last)
        )
        return frozenset(
            f"{n // 12:04}-{n % 12 + 1:02}" for n in range(first_month, last_month + 1)
        )
