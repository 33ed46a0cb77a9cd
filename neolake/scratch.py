"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from neolake.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame to shared storage and reads it back: :func:`materialize` or :meth:`Workspace.save`.
Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a single-machine session may go without the setting."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory, retained for the lifetime of the application."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark)).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so that executor loss cannot change the result.

    This truncates lineage and, unlike an RDD checkpoint, gives downstream joins accurate size statistics. The files
    remain until the application exits, so use a :class:`Workspace` for intermediates that no final result reads.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession))


def materialize_counting(
    rows: DataFrame, condition: str = "true", materializer: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching a SQL condition in the same pass."""
    observation = Observation()
    materialized_df = materializer(
        rows.observe(observation, F.expr(f"count_if({condition}) AS n"))
    )
    return materialized_df, observation.get["n"]


class Workspace:
    """Context manager for temporary materialized tables, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard(*self._folders)

    def save(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but retain the files only until the ``with`` block exits."""
        temp_dir = TemporaryFolder(self._spark, get_checkpoint_dir(self._spark))
        materialized_df = _write_and_read_back(rows, temp_dir.path)
        self._folders[materialized_df] = temp_dir
        return materialized_df

    def discard(self, *tables: DataFrame) -> None:
        """Delete tables returned by :meth:`save` before the block exits, such as a previous iteration's output."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read_back(rows: DataFrame, output_dir: str) -> DataFrame:
    rows.write.parquet(f"{output_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output_dir}/rows")
