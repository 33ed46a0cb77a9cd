"""Check each query against its documented schema and, where available, its plain SQL equivalent run in DuckDB."""

import pytest

from neolake.plain_sql import has_plain_sql, load_plain_sql
from neolake.queries import all_queries
from tests.compare import (
    assert_rows_equal,
    schema_string,
    documented_schema,
    run_duckdb,
    side_by_side,
)

QUERIES = {name: query for name, query in all_queries().items() if has_plain_sql(name)}

# Results must not depend on session config. The edge-case dataset runs with the physical plans used for large tables.
SETTINGS = {
    "sample_dir": {},
    "empty_dir": {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.caseSensitive": "true",
    },
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    },
}


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for setting, value in SETTINGS[request.param].items():
        session.conf.set(setting, value)

    def run_spark_and_duckdb(name):
        df = QUERIES[name](session, data_dir)
        return (
            schema_string(df),
            df.toArrow(),
            run_duckdb(data_dir, load_plain_sql(name)),
        )

    with side_by_side(request, run_spark_and_duckdb) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_sql(results, name):
    schema, actual, expected = results[name].result()
    assert schema == documented_schema(name)
    assert_rows_equal(actual, expected)


@pytest.fixture(scope="module")
def other_columns(request, spark, empty_dir):
    with side_by_side(
        request, lambda name: schema_string(all_queries()[name](spark, empty_dir))
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name not in QUERIES]
)
def test_query_without_plain_sql_matches_documented_schema(other_columns, name):
    assert other_columns[name].result() == documented_schema(name)
