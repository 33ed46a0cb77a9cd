"""Maintenance jobs that limit the number of data directories in a lake table."""

import json

from neolake.conventions import Days
from neolake.files import Files
from neolake.storage.claims import CommitLog
from neolake.storage.store import Transform
from neolake.storage.table import WRITE_DIR_PREFIX, Table, Version

MAX_FOLDERS = 32


def compact_if_needed(
    table: Table, row_filter: Transform = lambda df: df, days: Days | None = None
) -> None:
    """Compact a table, or its partitions for ``days``, after many appends, keeping the rows ``row_filter`` returns."""
    if (
        len(
            {
                _strip_month_partition(folder)
                for folder in table.version().folders_of(days)
            }
        )
        > MAX_FOLDERS
    ):
        table.rewrite(lambda df: row_filter(df).hint("rebalance"), days=days)


def record_view_version(table: Table, view_name: str, version: Version) -> None:
    """Record in the table's metadata that a catalog view now references this version instead of any earlier one."""
    view_log = CommitLog(
        Files(table.spark, table.path), f"{table.path}/_views/{view_name}"
    )
    while not view_log.claim(view_log.last() + 1, json.dumps(version.folders)):
        pass


def find_unreferenced_folders(table: Table) -> list[str]:
    """List write directories that neither the table nor its views reference: superseded, aborted or in progress."""
    files = Files(table.spark, table.path)
    referenced_folders = table.version().folders
    for view_name in files.names(f"{table.path}/_views/*"):
        view_log = CommitLog(files, f"{table.path}/_views/{view_name}")
        referenced_folders += json.loads(view_log.text(view_log.last()))
    live_dirs = set(map(_strip_month_partition, referenced_folders))
    return [
        table.locate(name)
        for name in files.names(f"{table.path}/{WRITE_DIR_PREFIX}*")
        if name not in live_dirs
    ]


def _strip_month_partition(folder: str) -> str:
    return folder.partition("/month=")[0]
