"""Helpers for comparing results against DuckDB and expected rows."""

import io
import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb

from tests.builders import SNAPSHOT_TABLES


def run_duckdb(data_dir, sql):
    """Run a SQL query against a snapshot's tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SNAPSHOT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def values(data, *columns):
    """Collect a DataFrame or Arrow table as sorted tuples of the given columns (all columns by default)."""
    table = data.toArrow() if hasattr(data, "toArrow") else data
    return sorted(
        zip(*[table[name].to_pylist() for name in columns or table.column_names]),
        key=_sort_key,
    )


def column(data, name):
    """Return the sorted values of one column, nulls first."""
    return [value for (value,) in values(data, name)]


def assert_rows_equal(actual, expected):
    """Assert that the rows match on the columns of ``expected``, comparing doubles with a relative tolerance."""
    actual, expected = (
        data.toArrow() if hasattr(data, "toArrow") else data
        for data in (actual, expected)
    )
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    actual_rows = values(actual, *columns)
    expected_rows = values(expected, *columns)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{columns}: found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def schema_string(df):
    """Format a DataFrame's column names and types as a single string."""
    return ", ".join(map(" ".join, df.dtypes))


def documented_schema(query_name):
    """Return the documented column names and types for a query."""
    return re.search(
        rf"`{query_name}` \| (.*) \|",
        (Path(__file__).parents[1] / "docs/columns.md").read_text(),
    )[1]


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def side_by_side(request, work):
    """Yield futures of ``work(name)``, keyed by the ``name`` of each selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently is several times faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            name: pool.submit(work, name)
            for name in dict.fromkeys(test.callspec.params["name"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other and type(one) is type(other)


def _sort_key(row):
    return [
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    ]
