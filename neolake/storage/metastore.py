"""Tables registered in the Spark catalog, for teams whose SQL users and tools rely on a metastore."""

from collections import defaultdict
from collections.abc import Mapping
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import FULL, MODE_PARAM, Days
from neolake.files import Files
from neolake.frames import conform_to_schema, single_row_df, empty_select_sql
from neolake.operators import new_rows
from neolake.schemas import (
    LEDGER,
    LOAD_TABLES,
    PARAMS,
    TableSpec,
    to_ddl,
    resolve_table_name,
)
from neolake.scratch import Workspace
from neolake.storage.claims import CommitLog
from neolake.storage.store import (
    LEDGER_TIEBREAKERS,
    Transform,
    FileStore,
    LedgerRow,
    filter_by_days,
)
from neolake.storage.table import Table, Version
from neolake.storage.upkeep import record_view_version
from neolake.storage.writing import ROWS_PER_FILE, prepare_for_write

CURRENT_RUNS = "tech.current_runs"


class Metastore(FileStore):
    """A store for the load tables in the session catalog; ``name_overrides`` remaps schema or table names.

    Missing tables are created under ``root`` in the ``provider`` format; existing tables keep their format, layout
    and location. Writes use Spark's native writer, so they are transactional if the table format is. Concurrent runs
    lock a table to write to it, and so never insert a key twice, provided that no write outlasts its ``lease``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name_overrides: Mapping[str, str] | None = None,
        provider: str = "parquet",
        lease: timedelta = timedelta(hours=6),
    ):
        self.spark = spark
        self._files = Files(spark, root)
        self.root = self._files.absolute(root)
        self._names = name_overrides or {}
        self._provider = provider
        self._lease = lease

    def set_up(self) -> None:
        """Set up the load tables and publish ``tech.current_runs``, a ledger view with one row per run."""
        for spec in LOAD_TABLES:
            if self.spark.catalog.tableExists(self._name(spec.name)):
                self._widen(spec)
            else:
                self._create(spec)
        if self.read(PARAMS).isEmpty():
            initial_mode = {"param_name": MODE_PARAM, "param_value": FULL}
            self.extend(
                PARAMS,
                lambda _: single_row_df(self.spark, PARAMS.columns, initial_mode),
            )
        self._create_view(CURRENT_RUNS, _select_current_runs(self._name(LEDGER.name)))

    def read(self, spec: TableSpec, days: Days | None = None) -> DataFrame:
        # Spark caches a table's file listing, which another session's write would leave stale.
        self.spark.catalog.refreshTable(self._name(spec.name))
        df = self.spark.table(self._name(spec.name))
        if days and "month" in df.columns:
            df = df.filter(
                f"month IN ({', '.join(map(_quote_sql_string, sorted(days.months))) or 'NULL'})"
            )
        return conform_to_schema(filter_by_days(df, days), spec.columns)

    def extend(
        self, spec: TableSpec, select_new_rows: Transform, days: Days | None = None
    ) -> int:
        table_cols = self._columns_of(spec)
        with self._turn(spec):
            new_df = conform_to_schema(
                select_new_rows(self.read(spec, days)), spec.columns
            )
            df, observation = prepare_for_write(
                new_df, spec.monthly_by if "month" in table_cols else None
            )
            aligned_df = df.select(
                *[
                    name if name in df.columns else F.lit(None).alias(name)
                    for name in table_cols
                ]
            )
            aligned_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).insertInto(
                self._name(spec.name)
            )
        return observation.get["rows"]

    def set_param(self, name: str, value: str) -> None:
        table = self._name(PARAMS.name)
        param_df = single_row_df(
            self.spark, PARAMS.columns, {"param_name": name, "param_value": value}
        )
        new_value = F.when(F.col("param_name") == name, value).otherwise(
            F.col("param_value")
        )
        with self._turn(PARAMS), Workspace(self.spark) as workspace:
            new_df = new_rows(param_df, self.read(PARAMS), PARAMS.key)
            updated_df = self.spark.table(table).withColumn("param_value", new_value)
            # Materialize first, since Spark cannot overwrite a table that it is reading from.
            workspace.save(
                updated_df.unionByName(new_df, allowMissingColumns=True)
            ).write.insertInto(table, overwrite=True)

    def show(self, name: str, table: Table) -> DataFrame:
        """Publish the current version of a lake table as the catalog view ``name``, and return the view's rows.

        The schema is created if it is missing. Readers see the old rows or the new ones, never a mix. A table that is
        partitioned by month also exposes its ``month`` column, and filtering on it prunes partitions.
        """
        version = table.version()
        self._create_view(name, _select_version(table, version))
        record_view_version(table, self._name(name), version)
        return self.spark.table(self._name(name))

    def _log(self, row: LedgerRow) -> None:
        self.extend(LEDGER, lambda _: single_row_df(self.spark, LEDGER.columns, row))

    def _turn(self, spec: TableSpec) -> AbstractContextManager:
        return CommitLog(
            self._files, f"{self.root}/_turns/{self._name(spec.name)}"
        ).turn(self._lease)

    def _create(self, spec: TableSpec) -> None:
        location = f"{self.root}/tables/{spec.name.replace('.', '/')}"
        table = self._name(spec.name)
        layout = f"USING {self._provider}" + (
            " PARTITIONED BY (month string)" if spec.monthly_by else ""
        )
        self._files.make_folder(location)
        self._create_schema_of(spec.name)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({to_ddl(spec.columns)}) {layout} LOCATION {_quote_sql_string(location)}"
        )
        # Partitions written under a previous catalog would otherwise stay unregistered and be loaded again.
        if self._files.names(f"{location}/month=*"):
            self.spark.catalog.recoverPartitions(table)

    def _create_view(self, name: str, query: str) -> None:
        self._create_schema_of(name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(name)} AS {query}")

    def _widen(self, spec: TableSpec) -> None:
        table_cols = self._columns_of(spec)
        if missing_cols := {
            name: dtype
            for name, dtype in spec.columns.items()
            if name not in table_cols
        }:
            self.spark.sql(
                f"ALTER TABLE {self._name(spec.name)} ADD COLUMNS ({to_ddl(missing_cols)})"
            )

    def _columns_of(self, spec: TableSpec) -> list[str]:
        return [
            name.lower() for name in self.spark.table(self._name(spec.name)).columns
        ]

    def _create_schema_of(self, name: str) -> None:
        schema = self._name(name).rpartition(".")[0]
        # Tables are stored outside the schema's location, so dropping the schema deletes no data.
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(f'{self.root}/_schemas/{schema}')}"
        )

    def _name(self, name: str) -> str:
        return resolve_table_name(name, self._names)


def _select_current_runs(ledger_name: str) -> str:
    order_by = ", ".join(
        [
            "run_end_ts DESC NULLS LAST",
            *[f"{name} NULLS LAST" for name in LEDGER_TIEBREAKERS],
        ]
    )
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY {order_by}) AS place FROM {ledger_name}"
    return f"SELECT {', '.join(LEDGER.columns)} FROM ({ranked_sql}) WHERE place = 1"


def _select_version(table: Table, version: Version) -> str:
    """Build a query for a lake table version, reading only the partitions of each write that are not superseded."""
    months_by_path = defaultdict(list)
    for folder in version.folders:
        write_dir, _, month = folder.partition("/month=")
        months_by_path[table.locate(write_dir)].append(_quote_sql_string(month))
    columns = ", ".join(f"`{name}`" for name in version.columns)
    scans = [
        (
            f"SELECT {columns}, month FROM parquet.`{write_dir}` WHERE month IN ({', '.join(months)})"
            if version.monthly_by
            else f"SELECT {columns} FROM parquet.`{write_dir}`"
        )
        for write_dir, months in months_by_path.items()
    ]
    month = {"month": "string"} if version.monthly_by else {}
    return " UNION ALL ".join(scans) or empty_select_sql({**version.columns, **month})


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
