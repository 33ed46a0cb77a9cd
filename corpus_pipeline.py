"""Turn raw documents into training shards: quality filtering, near-deduplication, decontamination, mixing and sharding.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages preserve the input
columns, including any beyond ``doc_id``, ``text``, ``lang`` and ``source``, and return an empty DataFrame for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.llm.decontamination import drop_contaminated
from neolake.llm.mixing import mix, assign_cyclic_weights
from neolake.llm.near_duplicates import drop_near_duplicates
from neolake.llm.quality import drop_low_quality
from neolake.llm.queries import N_SHARDS, SOURCE_WEIGHTS, read_table
from neolake.llm.sharding import assign_shards, stored_size, text_digest
from neolake.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or outside the perplexity range for its language."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% five-word shingle overlap), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Each appears zero to three times and keeps its id."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing shards by byte size and co-locating identical texts."""
    return assign_shards(
        docs, N_SHARDS, group=text_digest(), size=stored_size(), order=F.col("doc_id")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.save(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
