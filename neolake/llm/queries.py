"""Queries that run each corpus operator with its production settings on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from neolake.llm.decontamination import find_contamination
from neolake.llm.html_templates import extract_main_text
from neolake.llm.maxent import score_texts, train_maxent
from neolake.llm.mixing import plan_mix, assign_cyclic_weights
from neolake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from neolake.llm.quality import assess_quality
from neolake.llm.repeated_spans import remove_repeated_spans
from neolake.llm.sharding import assign_shards, stored_size, text_digest
from neolake.llm.toxicity import score_toxicity, train_toxicity
from neolake.llm.url_rules import ALLOW, BLOCK, apply_url_rules

N_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, for deduplication."""
    return group_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=4)
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts."""
    doc_metadata = read_table(spark, folder, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_digest().alias("digest"),
    )
    sharded = assign_shards(
        doc_metadata,
        N_SHARDS,
        group=F.col("digest"),
        size=F.col("size"),
        order=F.col("doc_id"),
    )
    return sharded.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to a source-weighted mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    model = train_maxent(docs.filter(~_is_held_out(7)))
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, removing site templates and boilerplate."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find the benchmark items quoted in each document, including matches with a few words changed."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels of three of four folds."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~_is_held_out(4))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(4).alias("held_out"), "score", predicted, "n_clauses"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule."""
    rules = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    return apply_url_rules(
        read_table(spark, folder, "pages"), rules.toDF("host", "path", "verdict")
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and return a digest of the remaining words."""
    deduplicated = remove_repeated_spans(
        read_table(spark, folder, "documents"), window=13
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics and flag documents that are short, repetitive or perplexity outliers."""
    return assess_quality(read_table(spark, folder, "documents"))


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the fold held out from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)
