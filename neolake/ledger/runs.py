"""Run lifecycle tracking: IN PROGRESS, then SUCCESS or FAILED."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.conventions import FAILED, IN_PROGRESS, MAX_MESSAGE_LENGTH, SUCCESS
from neolake.functions import timestamp
from neolake.schemas import RUN_REPORT
from neolake.storage.store import Store

log = logging.getLogger(__name__)

# Session config prefix for mapping a run name, such as DAILY_LOAD, to the name used in an existing ledger.
RUN_NAME_CONF_PREFIX = "spark.neolake.runName."


def get_run_name(spark: SparkSession, name: str) -> str:
    """Return the name used to log and look up a job's runs."""
    return spark.conf.get(RUN_NAME_CONF_PREFIX + name, name)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the ledger."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """A ledger row. ``covered_to`` is a daily run's watermark: all days up to it have been requested."""

    run_name: str
    run_id: str = field(default_factory=lambda: str(uuid4()))
    run_status: str = IN_PROGRESS
    run_message: str | None = None
    records_inserted: int = 0
    run_start_ts: datetime = field(default_factory=utc_now)
    run_end_ts: datetime | None = None
    run_mode: str | None = None
    covered_to: date | None = None

    def stamp(self, df: DataFrame) -> DataFrame:
        """Append this run's lineage columns, replacing any existing ones."""
        lineage = {
            "run_id": F.lit(self.run_id),
            "run_name": F.lit(self.run_name),
            "run_created_d": timestamp(self.run_start_ts),
        }
        return df.drop(*lineage).withColumns(lineage)

    def own(self, df: DataFrame) -> DataFrame:
        """Filter a staging table or the ledger to rows with this run's ID."""
        return df.filter(F.col("run_id") == self.run_id)


def open_run(store: Store, name: str, mode: str | None = None) -> Run:
    """Log a new run as IN PROGRESS."""
    run = Run(get_run_name(store.spark, name), run_mode=mode)
    store.open_run(asdict(run))
    log.info("%s %s started", run.run_name, run.run_id)
    return run


def close_run(
    store: Store,
    run: Run,
    status: str,
    message: str,
    params: Mapping[str, str] | None = None,
) -> None:
    """Log a run's final status and update the parameters that depend on it."""
    run.run_status, run.run_message, run.run_end_ts = (
        status,
        message[:MAX_MESSAGE_LENGTH],
        utc_now(),
    )
    store.close_run(asdict(run), params or {})
    log.info(
        "%s %s ended: %s, %d rows",
        run.run_name,
        run.run_id,
        status,
        run.records_inserted,
    )


@contextmanager
def logged_run(
    store: Store,
    name: str,
    message: str,
    mode: str | None = None,
    then_set: Mapping[str, str] | None = None,
) -> Iterator[Run]:
    """Log a block as a run. Store ``message`` and the ``then_set`` parameters on success; log and re-raise errors."""
    run = open_run(store, name, mode)
    try:
        yield run
        close_run(store, run, SUCCESS, message, then_set)
    except Exception as error:
        close_run(store, run, FAILED, str(error) or type(error).__name__)
        raise


def get_successful_runs(runs: DataFrame, name: str) -> DataFrame:
    """Return a load's successfully completed runs."""
    matches_name = F.col("run_name") == get_run_name(runs.sparkSession, name)
    return runs.filter(
        matches_name & (F.col("run_status") == SUCCESS) & F.isnotnull("run_end_ts")
    )


def to_report_schema(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Cast runs to the seven-column closing report schema, followed by ``extra_cols``."""
    return runs.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in RUN_REPORT.items()],
        *extra_cols,
    )
