"""Helpers for running NumPy code in Spark tasks, slicing text batches to bound worker memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from neolake.llm.arrays import sizes_to_offsets, run_offsets
from neolake.scratch import Workspace

# Equal-length columns keyed by name, as NumPy arrays, Arrow arrays or lists.
Arrays = Mapping[str, np.ndarray | pa.Array | list]

SLICE_BYTES = 1 << 20

_JOB_SETTINGS = {
    # Each step ends in a saved table, so nothing reads its shuffle files afterwards.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each batch has several off-heap copies: in Arrow, in the channel and in the worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The application retains every step's plan description, and the default format is many times longer.
    "spark.sql.ui.explainMode": "simple",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace for one operator, temporarily configuring the session to reduce disk and memory usage."""
    original_conf = {name: spark.conf.get(name) for name in _JOB_SETTINGS}
    try:
        for name, value in _JOB_SETTINGS.items():
            spark.conf.set(name, value)
        with Workspace(spark) as scratch:
            yield scratch
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def text_struct_column(
    text: Column | str, func: Callable[[pa.Array], Arrays], ddl: str
) -> Column:
    """Return a struct column with schema ``ddl``, computed by applying ``func`` to one slice of texts at a time."""
    schema = _ddl_to_arrow_schema(ddl)

    def compute_structs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_record_batch(func(texts[chunk]), schema).to_struct_array()
                for chunk in slice_by_bytes(texts)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on one of its fields.
    return F.arrow_udf(compute_structs, ddl).asNondeterministic()(text)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` of ``text``, returning rows with schema ``ddl``."""
    schema = _ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], slice_bytes):
                yield _to_record_batch(func(batch[chunk]), schema)

    return df.mapInArrow(map_partition, ddl)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.RecordBatch], Arrays], ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of complete groups sorted by integer ``key``, returning rows with schema ``ddl``.

    Unlike ``applyInArrow``, this handles many small groups in one call. Each group must be of bounded size.
    """
    schema = _ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = run_offsets(batch[key].to_numpy())[-2]
            pending = [batch[last_group_start:]]
            if last_group_start:
                yield _to_record_batch(func(batch[:last_group_start]), schema)
        for batch in pending:
            yield _to_record_batch(func(batch), schema)

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, ddl)


def slice_by_bytes(
    texts: pa.Array, n_bytes: int = SLICE_BYTES, borders: np.ndarray | None = None
) -> list[slice]:
    """Return slices of whole texts of about ``n_bytes`` each, splitting only at the offsets in ``borders`` if given."""
    borders = np.arange(len(texts) + 1) if borders is None else borders
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    split_points = borders[run_offsets(byte_offsets[borders[:-1]] // n_bytes)]
    return [slice(start, end) for start, end in pairwise(split_points.tolist())]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(arrays, schema)
