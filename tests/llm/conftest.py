"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import write_corpus, write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture
def spread_out(configure, monkeypatch):
    """Force large-table query plans: many partitions and batches, multi-stage fan-out and only bounded broadcasts."""
    monkeypatch.setattr("neolake.llm.parcels.SHARD_BYTES", 3000)
    monkeypatch.setattr("neolake.llm.parcels.MAX_FAN_OUT", 4)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
        }
    )
