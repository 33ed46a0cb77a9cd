"""The storage interface used by the loads."""

from abc import abstractmethod
from collections.abc import Callable, Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.frames import single_row_df
from neolake.functions import date_text_within
from neolake.operators import first_per_key, table_order
from neolake.schemas import LEDGER, PARAMS, TableSpec

Transform = Callable[[DataFrame], DataFrame]
LedgerRow = Mapping[str, object]

# Columns that break ties between records of a run with the same end timestamp.
LEDGER_TIEBREAKERS = (
    "run_status",
    "run_message",
    "records_inserted",
    "run_mode",
    "covered_to",
)


class Store(Protocol):
    """Storage for staging, quarantine, ledger and parameter tables in a lake, metastore or relational database."""

    spark: SparkSession

    def set_up(self) -> None:
        """Create any missing objects, with FULL as the initial load mode, and leave existing ones unchanged."""

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to rows whose ``date`` is in ``days``."""

    def extend(
        self, spec: TableSpec, select_new_rows: Transform, days: Days | None = None
    ) -> int:
        """Call ``select_new_rows`` on the existing rows (within ``days``), append the result and return its count."""

    def runs(self) -> DataFrame:
        """Return the ledger with one row per run."""

    def open_run(self, row: LedgerRow) -> None:
        """Log that a run has started."""

    def close_run(self, row: LedgerRow, params: Mapping[str, str]) -> None:
        """Log a run's outcome, and set the parameters that depend on it."""

    def set_param(self, name: str, value: str) -> None:
        """Set one parameter, leaving the others unchanged."""


class FileStore(Store):
    """A store that cannot update rows in place.

    Its ledger is an append-only log with one record per state change, so concurrent runs cannot overwrite each
    other's updates.
    """

    def runs(self) -> DataFrame:
        return current_runs(self.read(LEDGER))

    def open_run(self, row: LedgerRow) -> None:
        self._log(row)

    def close_run(self, row: LedgerRow, params: Mapping[str, str]) -> None:
        # Write the ledger first: a crash in between leaves the mode FULL, and repeating a FULL run is safe.
        self._log(row)
        for name, value in params.items():
            self.set_param(name, value)

    @abstractmethod
    def _log(self, row: LedgerRow) -> None:
        """Append a state record to the ledger."""


def filter_by_days(df: DataFrame, days: Days | None) -> DataFrame:
    """Return the rows whose ``date`` is in ``days``, or all rows if no days are given."""
    return df.filter(date_text_within("date", days)) if days else df


def current_runs(records: DataFrame) -> DataFrame:
    """Return the latest state record per run by end timestamp; closed records take precedence over open ones."""
    return first_per_key(
        records,
        LEDGER.key,
        [F.desc_nulls_last("run_end_ts"), *table_order(LEDGER_TIEBREAKERS)],
    )


def upsert_param(params_df: DataFrame, name: str, value: str) -> DataFrame:
    """Return the parameters with a single row for ``name``, replacing any existing rows for it."""
    new_df = single_row_df(
        params_df.sparkSession,
        PARAMS.columns,
        {"param_name": name, "param_value": value},
    )
    return params_df.filter(~F.equal_null("param_name", F.lit(name))).unionByName(
        new_df
    )
