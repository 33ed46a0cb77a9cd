"""Replay archived records through a streaming job, as in a backfill."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from neolake.files import Files
from neolake.scratch import create_scratch_dir
from neolake.sources.landing import Landing
from neolake.streaming.sinks import catch_up


def replay(
    job: Callable[..., DataStreamWriter],
    archives: Sequence[tuple[DataFrame, str]],
    in_order: bool = True,
) -> None:
    """Replay each archive, a (DataFrame, time column) pair, as an input stream to ``job``.

    The older half lands first if ``in_order``, otherwise the newer half does. The job stops between halves and must
    resume from its checkpoint. Within a half, batches are ordered by the time column, then by the first column.
    """
    sources = [_prepare_replay_files(df, time_column) for df, time_column in archives]
    for half_index in (0, 1) if in_order else (1, 0):
        for landing, halves in sources:
            _release_files(landing, halves[half_index])
        catch_up(job(*[landing.stream() for landing, _ in sources]))


def _prepare_replay_files(
    df: DataFrame, time_column: str
) -> tuple[Landing, list[list[str]]]:
    """Write ``df`` to a hidden subfolder of a new landing zone; return the zone and each half's sorted file names."""
    spark = df.sparkSession
    landing = Landing(spark, create_scratch_dir(spark), dict(df.dtypes))
    n_files = max(2, spark.sparkContext.defaultParallelism, len(df.inputFiles()))
    df.repartitionByRange(n_files, time_column, df.columns[0]).write.parquet(
        f"{landing.folder}/_held"
    )
    file_names = Files(spark, landing.folder).names(f"{landing.folder}/_held/part-*")
    file_names.sort(key=lambda name: int(name.split("-")[1]))
    return landing, [
        file_names[: len(file_names) // 2],
        file_names[len(file_names) // 2 :],
    ]


def _release_files(landing: Landing, file_names: Sequence[str]) -> None:
    files = Files(landing.spark, landing.folder)
    for mtime_ms, name in enumerate(file_names, start=time.time_ns() // 1_000_000):
        files.set_modified(f"{landing.folder}/_held/{name}", mtime_ms)
        files.rename(f"{landing.folder}/_held/{name}", f"{landing.folder}/{name}")
