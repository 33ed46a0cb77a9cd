"""The staging data required for an incremental warehouse refresh."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.schemas import DAILY
from neolake.scratch import materialize
from neolake.storage.store import Store
from neolake.warehouse.cleaning import dated


@dataclass(frozen=True)
class StagingIncrement:
    """The ``keys`` of newly staged rows, the affected ``days``, and all staged ``rows`` for those days."""

    keys: DataFrame
    days: Days
    rows: DataFrame

    @classmethod
    def of(cls, new_rows: DataFrame, store: Store) -> Self:
        """Build an increment from a single scan of the new daily staging rows.

        Their distinct dates are few enough to collect and are used to prune all later scans.
        """
        keys = materialize(dated(new_rows).select(*DAILY.key))
        days = Days.covering(keys.agg(F.collect_set("date")).first()[0])
        rows = store.read(DAILY, days).join(
            F.broadcast(keys.select("date").distinct()), "date", "left_semi"
        )
        return cls(keys, days, rows.select(*DAILY.columns))
