"""A data lake with the ``tech``, ``stg`` and ``dwh`` schemas as directories of Parquet tables under one root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import FULL, MODE_PARAM, Days
from neolake.files import Files
from neolake.frames import empty_df, single_row_df
from neolake.operators import new_rows
from neolake.schemas import (
    CATALOG_QUARANTINE,
    FEED_QUARANTINE,
    LEDGER,
    LOAD_TABLES,
    PARAMS,
    TableSpec,
)
from neolake.storage.store import (
    Transform,
    FileStore,
    LedgerRow,
    current_runs,
    filter_by_days,
    upsert_param,
)
from neolake.storage.table import Table
from neolake.storage.upkeep import compact_if_needed
from neolake.storage.writing import ROWS_PER_FILE

SCHEMAS = ("tech", "stg", "dwh")


class Lake(FileStore):
    """A store for the tables under ``root``. Writes are atomic, and concurrent runs never insert a key twice."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)

    def path(self, name: str) -> str:
        """Return the directory of a schema or table."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(self, name: str) -> Table:
        """The table of a name such as ``dwh.dim_object``, whether or not it exists yet."""
        return Table(self.spark, self.path(name), self.rows_per_file)

    def table_names(self) -> list[str]:
        """List the qualified names of all existing tables."""
        names = [
            f"{schema}.{name}"
            for schema in SCHEMAS
            for name in self._files.names(f"{self.path(schema)}/*")
        ]
        return [name for name in names if self.table(name).exists()]

    def add_missing(self, name: str, df: DataFrame, key: Sequence[str]) -> int:
        """Append rows whose key is not in the table, creating it if needed; return the number inserted."""
        table = self.table(name)
        table.create(dict(df.dtypes))
        return table.extend(lambda existing_df: new_rows(df, existing_df, key))

    def set_up(self) -> None:
        for spec in LOAD_TABLES:
            self.table(spec.name).create(spec.columns, spec.monthly_by)
        params_table = self.table(PARAMS.name)
        if not params_table.version().folders:
            initial_mode_df = upsert_param(
                empty_df(self.spark, PARAMS.columns), MODE_PARAM, FULL
            )
            params_table.extend(
                lambda existing_df: new_rows(initial_mode_df, existing_df, PARAMS.key)
            )

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        return filter_by_days(self.table(spec.name).read(days), days)

    def extend(
        self, spec: TableSpec, select_new_rows: Transform, days: Days | None = None
    ) -> int:
        table = self.table(spec.name)
        n_inserted = table.extend(
            lambda existing_df: select_new_rows(filter_by_days(existing_df, days)), days
        )
        if spec in (FEED_QUARANTINE, CATALOG_QUARANTINE):
            compact_if_needed(table)
        return n_inserted

    def set_param(self, name: str, value: str) -> None:
        self.table(PARAMS.name).rewrite(
            lambda params_df: upsert_param(params_df, name, value)
        )

    def _log(self, row: LedgerRow) -> None:
        ledger_table = self.table(LEDGER.name)
        ledger_table.append(single_row_df(self.spark, LEDGER.columns, row))
        # Compact only at run start, so that a compaction failure cannot affect the record of a finished run.
        if not row["run_end_ts"]:
            compact_if_needed(ledger_table, current_runs)
