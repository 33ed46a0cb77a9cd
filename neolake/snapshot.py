"""Read-only snapshot of the landed API responses, staging tables and control tables.

Each package's ``queries`` module runs its jobs against a snapshot. Jobs that write use a sandbox of shallow-cloned
tables that reference the snapshot's files, so any job can be tested on real data without copying or modifying it.
"""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.frames import repartition_small_scan
from neolake.schemas import (
    CATALOG,
    CATALOG_PAGE,
    DAILY,
    FEED_DOCUMENT,
    LEDGER,
    LOAD_TABLES,
    PARAMS,
    RUN_REPORT,
    Columns,
    TableSpec,
    to_ddl,
)
from neolake.scratch import create_scratch_dir
from neolake.sources.landing import LandingZone
from neolake.storage.lake import Lake
from neolake.storage.store import LedgerRow
from neolake.storage.table import Table

# Default as-of date and time for queries: the scheduled run, in UTC.
AS_OF = date(2025, 6, 24)
AS_OF_TIME = datetime(2025, 6, 24, 19)


class Sandbox(Lake):
    """A lake that tracks the runs it starts. Uses a new shared scratch directory unless ``root`` is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        super().__init__(spark, root or create_scratch_dir(spark))
        self.run_ids: list[str] = []

    def table(self, name: str) -> Table:
        """Return the named table, creating it on demand if it is one of ``LOAD_TABLES``."""
        table = super().table(name)
        for spec in LOAD_TABLES:
            if spec.name == name:
                table.create(spec.columns, spec.monthly_by)
        return table

    def open_run(self, row: LedgerRow) -> None:
        super().open_run(row)
        self.run_ids.append(row["run_id"])

    def own(self, df: DataFrame) -> DataFrame:
        """Filter a staging table or the ledger to the rows written by this sandbox's runs."""
        return df.filter(F.col("run_id").isin(self.run_ids))


class Snapshot:
    """Reader for the tables in ``data_dir``: a lake root, or an export of ``<table>.parquet`` files or directories."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.lake = Lake(spark, data_dir)
        self._landed = LandingZone(spark, self.lake.root)
        self.is_lake = self.lake.table(PARAMS.name).exists()

    @cached_property
    def feed_documents(self) -> DataFrame:
        """Landed feed responses, one per date range request."""
        if self.is_lake:
            return self._landed.documents()
        return repartition_small_scan(
            self._exported("feed_documents", FEED_DOCUMENT), "fetch_id"
        )

    @cached_property
    def catalog_pages(self) -> DataFrame:
        """Landed catalog responses, one per page request."""
        if self.is_lake:
            return self._landed.pages()
        return repartition_small_scan(
            self._exported("catalog_pages", CATALOG_PAGE), "fetch_id"
        )

    @cached_property
    def reports(self) -> DataFrame:
        """Run completion reports to merge into the ledger."""
        return (
            self._landed.reports.read()
            if self.is_lake
            else self._exported("run_updates", RUN_REPORT)
        )

    @cached_property
    def daily(self) -> DataFrame:
        """The daily staging table."""
        return self._stored(DAILY)

    @cached_property
    def catalog(self) -> DataFrame:
        """The catalog staging table."""
        return self._stored(CATALOG)

    @cached_property
    def params(self) -> DataFrame:
        """The parameter table."""
        return self._stored(PARAMS)

    @cached_property
    def runs(self) -> DataFrame:
        """The ledger, with one row per run. Columns missing from older ledger schemas are null."""
        return self.lake.runs() if self.is_lake else self._stored(LEDGER)

    def sandbox(self, *tables_to_clone: TableSpec) -> Sandbox:
        """Create a sandbox with shallow clones of ``tables_to_clone``. The other load tables start empty."""
        sandbox_lake = Lake(self.spark, create_scratch_dir(self.spark))
        for spec in tables_to_clone:
            target = sandbox_lake.table(spec.name)
            if self.is_lake:
                source = self.lake.table(spec.name)
                version = source.version()
                target.create(
                    version.columns,
                    version.monthly_by,
                    [source.locate(name) for name in version.folders],
                )
            else:
                target.create(
                    spec.columns, parquet=[self._export_path(spec.short_name)]
                )
        return Sandbox(self.spark, sandbox_lake.root)

    def _stored(self, spec: TableSpec) -> DataFrame:
        return (
            self.lake.read(spec)
            if self.is_lake
            else self._exported(spec.short_name, spec.columns)
        )

    def _exported(self, name: str, columns: Columns) -> DataFrame:
        return self.spark.read.schema(to_ddl(columns)).parquet(self._export_path(name))

    def _export_path(self, name: str) -> str:
        return f"{self.lake.root}/{name}.parquet"
