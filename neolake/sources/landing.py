"""The landing zone: directories of raw API responses, stored unmodified."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.files import Files
from neolake.frames import conform_to_schema, empty_df, repartition_small_scan
from neolake.schemas import (
    CATALOG_PAGE,
    FEED_DOCUMENT,
    RUN_REPORT,
    RUN_START,
    Columns,
    to_ddl,
)
from neolake.sources.documents import OK

BYTES_PER_BATCH = 4 << 30

# Spark truncates JSON timestamps to milliseconds by default, so set a microsecond format explicitly.
_OPTIONS = {
    "recursiveFileLookup": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


@dataclass(frozen=True)
class Landing:
    """A landing directory of Parquet or JSON Lines records with the schema given by ``columns``."""

    spark: SparkSession
    folder: str
    columns: Columns
    format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all records landed so far."""
        if not Files(self.spark, self.folder).exists(self.folder):
            return empty_df(self.spark, self.columns)
        return self.spark.read.load(
            self.folder, self.format, to_ddl(self.columns), mode="FAILFAST", **_OPTIONS
        )

    def stream(self, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
        """Stream files as they land. A backlog is processed oldest first, in size-limited micro-batches."""
        Files(self.spark, self.folder).make_folder(self.folder)
        reader = self.spark.readStream.options(
            mode="FAILFAST", maxBytesPerTrigger=bytes_per_batch, **_OPTIONS
        )
        return reader.load(self.folder, self.format, to_ddl(self.columns))

    def deliver(self, df: DataFrame) -> None:
        """Land records atomically by writing to a hidden temporary directory and then renaming it."""
        batch_id = uuid4().hex
        temp_path = f"{self.folder}/_{batch_id}"
        conform_to_schema(df, self.columns).write.save(
            temp_path, self.format, **_OPTIONS
        )
        Files(self.spark, self.folder).rename(temp_path, f"{self.folder}/{batch_id}")


class LandingZone:
    """The directories under ``<root>/landing``.

    ``feed`` and ``catalog`` hold API responses; ``starts`` and ``reports`` hold events published by external runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.feed = Landing(spark, f"{root}/landing/feed", FEED_DOCUMENT)
        self.catalog = Landing(spark, f"{root}/landing/catalog", CATALOG_PAGE)
        self.starts = Landing(spark, f"{root}/landing/starts", RUN_START)
        self.reports = Landing(spark, f"{root}/landing/reports", RUN_REPORT)

    def documents(self) -> DataFrame:
        """Read all feed documents, partitioned for parallel parsing."""
        return repartition_small_scan(self.feed.read(), "fetch_id")

    def pages(self) -> DataFrame:
        """Read all catalogue pages, partitioned for parallel parsing."""
        return repartition_small_scan(self.catalog.read(), "fetch_id")


def read_feed_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read feed documents from files named ``<start date>_<end date>*.json``, one response body per file."""
    date_range_pattern = r"^(\d{4}-\d\d-\d\d)_(\d{4}-\d\d-\d\d)"
    return _read_bodies(spark, input_dir, "????-??-??_????-??-??*.json").select(
        "fetch_id",
        F.regexp_extract("file_name", date_range_pattern, 1)
        .cast("date")
        .alias("start_date"),
        F.regexp_extract("file_name", date_range_pattern, 2)
        .cast("date")
        .alias("end_date"),
        "fetched_ts",
        "http_status",
        "body",
    )


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read catalogue pages from files named ``<page number>*.json``, one response body per file."""
    page_no = F.regexp_extract("file_name", r"^\d+", 0).cast("bigint").alias("page_no")
    return _read_bodies(spark, input_dir, "[0-9]*.json").select(
        "fetch_id", page_no, "fetched_ts", "http_status", "body"
    )


def _read_bodies(spark: SparkSession, input_dir: str, glob_pattern: str) -> DataFrame:
    files_df = spark.read.text(
        input_dir, wholetext=True, pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS fetch_id",
        "_metadata.file_name",
        "convert_timezone('UTC', _metadata.file_modification_time) AS fetched_ts",
        f"{OK} AS http_status",
        "value AS body",
    )
