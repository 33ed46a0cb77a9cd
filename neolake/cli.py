"""Incremental loads, run control and a warehouse for near-Earth object feeds. A scheduler calls `run` once a day."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from neolake.conventions import DELTA, FULL
from neolake.ledger.maintenance import close_stale_runs, merge_reports
from neolake.ledger.runs import utc_now
from neolake.loads import (
    Landed,
    Service,
    Source,
    backfill_daily,
    refresh_daily,
    run_loads,
)
from neolake.plans.pages import pages_to_repeat
from neolake.plans.windows import find_requests_to_retry
from neolake.quality.rules import check_staging
from neolake.queries import all_queries
from neolake.session import build_session
from neolake.sources.clients import HttpClient
from neolake.sources.extract import extract_catalog, extract_feed
from neolake.sources.landing import (
    BYTES_PER_BATCH,
    LandingZone,
    read_feed_files,
    read_page_files,
)
from neolake.staging.cleanup import compact_by_month, deduplicate, roll_back_failed_runs
from neolake.staging.corrections import correct_daily, sync_catalog
from neolake.storage.database import Database
from neolake.storage.jdbc import Credentials, Jdbc
from neolake.storage.lake import Lake
from neolake.storage.metastore import Metastore
from neolake.storage.store import Store
from neolake.storage.upkeep import find_unreferenced_folders
from neolake.streaming.loads import follow_catalog, load_as_landed, pass_keys_once
from neolake.streaming.monitors import (
    follow_daily_facts,
    raise_alerts,
    track_objects,
    watch_fetches,
)
from neolake.streaming.runs import apply_reports, watch_timeouts
from neolake.streaming.sinks import catch_up, run_continuously
from neolake.views import register_views
from neolake.warehouse.build import TABLES, update_warehouse

MAINTENANCE_JOBS = {
    "check": lambda lake, landed: check_staging(lake),
    "correct": lambda lake, landed: correct_daily(lake, landed.documents()),
    "sync-catalog": lambda lake, landed: sync_catalog(lake, landed.pages()),
    "deduplicate": lambda lake, landed: deduplicate(lake),
    "roll-back": lambda lake, landed: roll_back_failed_runs(lake),
    "compact": lambda lake, landed: compact_by_month(lake),
    "merge-reports": lambda lake, landed: merge_reports(lake, landed.reports.read()),
    "close-stale": lambda lake, landed: close_stale_runs(lake, utc_now()),
}
# Each streaming job with the landing folders that it reads.
STREAMING_JOBS = {
    "load": (load_as_landed, ["feed"]),
    "catalog": (follow_catalog, ["catalog"]),
    "distinct": (pass_keys_once, ["feed"]),
    "facts": (follow_daily_facts, ["feed"]),
    "objects": (track_objects, ["feed"]),
    "alerts": (raise_alerts, ["feed"]),
    "health": (watch_fetches, ["feed", "catalog"]),
    "reports": (apply_reports, ["reports"]),
    "timeouts": (watch_timeouts, ["starts", "reports"]),
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command. Errors are raised, so a scheduler sees a failed run in the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("neolake").setLevel(logging.INFO)
    options.command(spark or build_session(dict(options.conf)), options)


def _init(spark: SparkSession, options: Namespace) -> None:
    """Create the tables that are missing; a new store starts in the mode FULL."""
    _create_store(spark, options).set_up()


def _set(spark: SparkSession, options: Namespace) -> None:
    """Set a parameter, such as EXECUTION_MODE."""
    _create_store(spark, options).set_param(options.parameter, options.value)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Load the feed and then the catalogue in the stored mode."""
    store = _create_store(spark, options)
    source = _create_source(spark, options)
    run_loads(store, source, options.as_of, options.mode, strict=options.strict)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Reload the feed from the day in the parameter s_full_refresh_date_ts."""
    refresh_daily(
        _create_store(spark, options), _create_source(spark, options), options.as_of
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load what has come late for days behind the high-water mark."""
    backfill_daily(_create_store(spark, options), _create_source(spark, options))


def _refetch(spark: SparkSession, options: Namespace) -> None:
    """Request again the windows and pages whose latest answer is unusable."""
    client = HttpClient.from_environment(options.connections)
    landed = LandingZone(spark, options.root)
    windows = find_requests_to_retry(landed.documents()).selectExpr(
        "start_date AS window_start", "end_date AS window_end"
    )
    extract_feed(client, windows, landed.feed)
    extract_catalog(client, pages_to_repeat(landed.pages()), landed.catalog)


def _migrate(spark: SparkSession, options: Namespace) -> None:
    """Copy the tables of a database into a new lake, where the runs can then go on."""
    _create_database_store(spark, options).migrate(Lake(spark, options.root))


def _maintain(spark: SparkSession, options: Namespace) -> None:
    """Run upkeep jobs on a lake's staging tables and ledger, in the order given."""
    for job in options.jobs:
        MAINTENANCE_JOBS[job](
            Lake(spark, options.root), LandingZone(spark, options.root)
        )


def _warehouse(spark: SparkSession, options: Namespace) -> None:
    """Build a lake's warehouse, or merge into it what has been staged since the last time."""
    lake = Lake(spark, options.root)
    update_warehouse(
        lake, LandingZone(spark, options.root).pages(), options.as_of, options.rebuild
    )
    if options.publish:
        for name in TABLES:
            Metastore(spark, options.root).show(name, lake.table(name))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Let a streaming job catch up with what has landed in a lake, or keep it running."""
    prepare, folders = STREAMING_JOBS[options.job]
    if (prepare is pass_keys_once) != (options.horizon_days is not None):
        raise SystemExit(
            "The job distinct needs --horizon-days, and no other job takes it"
        )
    if prepare is pass_keys_once:
        prepare = partial(prepare, horizon=timedelta(days=options.horizon_days))
    landed = LandingZone(spark, options.root)
    job = prepare(
        *[getattr(landed, name).stream(options.batch_bytes) for name in folders],
        Lake(spark, options.root),
    )
    if options.every:
        run_continuously(job, options.every)
    else:
        catch_up(job)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named report, or try a job in a sandbox, on a lake or an export; neither is changed."""
    query = all_queries()[options.name]
    times = {"as_of": options.as_of, "now": utc_now()}
    taken = {
        name: value
        for name, value in times.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(spark, options.root, **taken), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a statement over the tables of a lake or an export, which go by their names without a schema."""
    register_views(spark, options.root)
    _write_or_show(spark.sql(options.statement), options)


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that no table of a lake and no published view reads; they may be deleted while no job runs."""
    lake = Lake(spark, options.root)
    for name in lake.table_names():
        for folder in find_unreferenced_folders(lake.table(name)):
            print(folder)


def _create_store(spark: SparkSession, options: Namespace) -> Store:
    if options.store == "metastore":
        return Metastore(spark, options.root, dict(options.rename), options.provider)
    return (
        _create_database_store(spark, options)
        if options.store == "database"
        else Lake(spark, options.root)
    )


def _create_database_store(spark: SparkSession, options: Namespace) -> Database:
    return Database(
        Jdbc(spark, Credentials.from_environment(), options.connections),
        dict(options.rename),
    )


def _create_source(spark: SparkSession, options: Namespace) -> Source:
    if folder := options.files:
        return Landed(
            read_feed_files(spark, f"{folder}/feed"),
            read_page_files(spark, f"{folder}/catalog"),
        )
    landed = LandingZone(spark, options.root)
    if options.fetch:
        return Service(HttpClient.from_environment(options.connections), landed)
    return Landed(landed.documents(), landed.pages())


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(truncate=60)


def _build_parser() -> ArgumentParser:
    day, parallel, names, source, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    day.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=utc_now().date(),
        help="last day; today by default",
    )
    parallel.add_argument(
        "--connections",
        type=int,
        default=8,
        help="to the service or the database at a time",
    )
    names.add_argument(
        "--rename",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "YOURS"),
        help="a schema or schema.table",
    )
    store = ArgumentParser(add_help=False, parents=[names, parallel])
    store.add_argument(
        "--store", choices=["lake", "metastore", "database"], default="lake"
    )
    store.add_argument(
        "--provider", default="parquet", help="the format of new metastore tables"
    )
    origin = source.add_mutually_exclusive_group()
    origin.add_argument(
        "--fetch",
        action="store_true",
        help="ask the service instead of reading what has landed",
    )
    origin.add_argument(
        "--files",
        metavar="FOLDER",
        help="read plain JSON files in FOLDER/feed and FOLDER/catalog",
    )
    output.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows as Parquet instead of showing the first",
    )

    parser = ArgumentParser(prog="neolake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[SparkSession, Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        purpose = action.__doc__
        added = commands.add_parser(
            action.__name__.lstrip("_"),
            help=purpose,
            description=purpose,
            parents=shared,
        )
        added.add_argument("root", help="the folder of the lake and its landing zone")
        added.add_argument(
            "--conf",
            nargs=2,
            action="append",
            default=[],
            metavar=("SPARK_SETTING", "VALUE"),
        )
        added.set_defaults(command=action)
        return added

    command(_init, store)
    setting = command(_set, store)
    setting.add_argument("parameter")
    setting.add_argument("value")
    run = command(_run, store, source, day)
    run.add_argument("--mode", choices=[FULL, DELTA], help="instead of the stored mode")
    run.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed input instead of quarantining it",
    )
    command(_refresh, store, source, day)
    command(_backfill, store, source)
    command(_refetch, parallel)
    command(_migrate, names, parallel)
    command(_maintain).add_argument("jobs", nargs="+", choices=MAINTENANCE_JOBS)
    warehouse = command(_warehouse, day)
    warehouse.add_argument(
        "--rebuild", action="store_true", help="start afresh, as after a rollback"
    )
    warehouse.add_argument(
        "--publish",
        action="store_true",
        help="show the tables in the session's catalog",
    )
    stream = command(_stream)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, with a batch at this interval",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BYTES_PER_BATCH,
        help="of landed files in one batch",
    )
    stream.add_argument(
        "--horizon-days",
        type=float,
        help="for distinct: how long keys are kept and rows may lag",
    )
    command(_query, day, output).add_argument("name", choices=all_queries())
    command(_sql, output).add_argument("statement")
    command(_unused)
    return parser
