"""Parquet tables with atomic commits: write to a new directory, validate it, then publish it.

Plain Parquet has no transactions, so files that may have readers are never modified. Each write goes to its own
directory, and a small versioned manifest then lists the directories that make up the table. A job that fails before
committing leaves the table unchanged, and of two jobs that start from the same version only one can commit the next.
Nothing is deleted, so a DataFrame remains a snapshot of the version that it was read from.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import Days
from neolake.errors import ConcurrentWriteError, RowCountMismatchError
from neolake.files import Files
from neolake.frames import conform_to_schema, empty_df
from neolake.schemas import Columns, to_ddl
from neolake.storage.claims import CommitLog
from neolake.storage.store import Transform
from neolake.storage.writing import ROWS_PER_FILE, prepare_for_write

WRITE_DIR_PREFIX = "write-"
_MAX_COMMIT_ATTEMPTS = 20


@dataclass(frozen=True)
class Version:
    """The manifest of a table version. If ``monthly_by`` names a date column, each directory is a month partition."""

    number: int
    columns: Columns
    folders: list[str]
    monthly_by: str | None = None

    def folders_of(self, days: Days | None) -> list[str]:
        """Return the directories that may contain rows for ``days``."""
        if days is None or not self.monthly_by:
            return self.folders
        months = days.months
        # An append that started before the table was partitioned leaves an unpartitioned directory; never prune it.
        return [
            name
            for name in self.folders
            if "/month=" not in name or name.rpartition("=")[2] in months
        ]


class Table:
    """A table under ``path`` with optimistic concurrency: conflicting changes are retried on the latest version."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self.spark = spark
        self.path = path
        self.rows_per_file = rows_per_file
        self._files = Files(spark, path)
        self._versions = CommitLog(self._files, f"{path}/_versions")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._versions.is_taken(1)

    def create(
        self,
        columns: Columns,
        monthly_by: str | None = None,
        parquet: Sequence[str] = (),
    ) -> None:
        """Create the table if missing, empty or over existing ``parquet`` data, which is not copied or modified."""
        if not self.exists():
            self._claim(Version(0, columns, [], monthly_by), list(parquet))

    def version(self) -> Version:
        """Return the current version."""
        if not (version_no := self._versions.last()):
            raise FileNotFoundError(f"There is no table at {self.path}")
        return Version(**json.loads(self._versions.text(version_no)))

    def locate(self, folder: str) -> str:
        """Return the full path of a directory listed in a version."""
        return (
            f"{self.path}/{folder}" if folder.startswith(WRITE_DIR_PREFIX) else folder
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the current version, pruning any month partitions that do not overlap ``days``."""
        return self._rows_of(self.version(), days)

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and read them back. Creates the table if it is missing."""
        self.create(dict(df.dtypes))
        initial_version = self.version()
        folders, _ = self._write(
            df, initial_version.columns, initial_version.monthly_by
        )
        for base in self._attempts():
            if not folders or self._claim(base, base.folders + folders):
                return self._scan(folders, initial_version.columns)

    def extend(self, select_new_rows: Transform, days: Days | None = None) -> int:
        """Call ``select_new_rows`` on the existing rows (pruned by ``days``), append the result, return its count."""
        for base in self._attempts():
            folders, n_rows = self._write(
                select_new_rows(self._rows_of(base, days)),
                base.columns,
                base.monthly_by,
            )
            if not folders or self._claim(base, base.folders + folders):
                return n_rows

    def replace(
        self,
        df: DataFrame,
        expected_rows: int | None = None,
        monthly_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, and read it back. Creates the table if it is missing."""
        pending_version = self.prepare(df, monthly_by)
        written_df = self._checked(self._rows_of(pending_version), expected_rows)
        self.publish(pending_version)
        return written_df

    def prepare(self, df: DataFrame, monthly_by: str | None = None) -> Version:
        """Write the data files without making them visible to readers (the slow phase of :meth:`replace`)."""
        columns = dict(df.dtypes)
        return Version(0, columns, self._write(df, columns, monthly_by)[0], monthly_by)

    def publish(self, pending_version: Version) -> None:
        """Commit a prepared version as the table's content (the fast phase of :meth:`replace`)."""
        if not self.exists() and self._claim(pending_version, pending_version.folders):
            return
        for base in self._attempts():
            if self._claim(
                replace(pending_version, number=base.number), pending_version.folders
            ):
                return

    def rewrite(
        self,
        transform: Transform,
        *,
        days: Days | None = None,
        remarks: Sequence[str] = (),
        expected_rows: Callable[[DataFrame], int] | None = None,
        monthly_by: str | None = None,
    ) -> DataFrame:
        """Replace the existing rows with the result of applying ``transform`` to them, and read the result back.

        Args:
            days: The only days that change. A table partitioned by month rewrites just the partitions containing them.
            remarks: Audit columns that describe what the transform did to each row. They are written and read back
                with the rows, but are not part of the table schema.
            expected_rows: Computes the expected row count from the existing rows. On a mismatch, nothing is committed.
            monthly_by: Partition the table by the month of this date column from now on.
        """
        for base in self._attempts():
            old_folders = base.folders_of(days)
            existing_df = self._scan(old_folders, base.columns)
            new_df = transform(existing_df)
            columns = {
                **base.columns,
                **{name: dtype for name, dtype in new_df.dtypes if name in remarks},
            }
            target_version = replace(base, monthly_by=base.monthly_by or monthly_by)
            folders, _ = self._write(new_df, columns, target_version.monthly_by)
            written_df = self._checked(
                self._scan(folders, columns),
                expected_rows(existing_df) if expected_rows else None,
            )
            if self._claim(
                target_version, sorted(set(base.folders) - set(old_folders)) + folders
            ):
                return written_df

    def _attempts(self) -> Iterator[Version]:
        for _ in range(_MAX_COMMIT_ATTEMPTS):
            yield self.version()
        raise ConcurrentWriteError(
            f"Other jobs keep changing {self.path}; this one has published nothing"
        )

    def _rows_of(self, version: Version, days: Days | None = None) -> DataFrame:
        return self._scan(version.folders_of(days), version.columns)

    def _scan(self, folders: Sequence[str], columns: Columns) -> DataFrame:
        if not folders:
            return empty_df(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            *map(self.locate, folders)
        )

    def _write(
        self, df: DataFrame, columns: Columns, monthly_by: str | None
    ) -> tuple[list[str], int]:
        folder = WRITE_DIR_PREFIX + uuid4().hex
        df, observation = prepare_for_write(conform_to_schema(df, columns), monthly_by)
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(self.locate(folder), partitionBy="month" if monthly_by else None)
        n_rows = observation.get["rows"]
        if monthly_by:
            return [
                f"{folder}/{month}"
                for month in self._files.names(f"{self.locate(folder)}/month=*")
            ], n_rows
        return [folder] if n_rows else [], n_rows

    def _checked(self, written_df: DataFrame, expected_rows: int | None) -> DataFrame:
        if (
            expected_rows is not None
            and (actual_rows := written_df.count()) != expected_rows
        ):
            raise RowCountMismatchError(
                f"{self.path} should get {expected_rows} rows, but {actual_rows} were written"
            )
        return written_df

    def _claim(self, base: Version, folders: list[str]) -> bool:
        """Try to commit the version after ``base``; return False if another job committed it first."""
        next_version = replace(base, number=base.number + 1, folders=folders)
        return self._versions.claim(
            next_version.number, json.dumps(asdict(next_version))
        )
