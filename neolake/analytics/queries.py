"""Queries that run reports, sketches and models against a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from neolake.analytics import approaches, models, sketches
from neolake.analytics.identity import resolve_object_identities
from neolake.analytics.outliers import sigma_clip_speeds
from neolake.conventions import Days
from neolake.operators.bloom import build_filter
from neolake.schemas import DAILY
from neolake.snapshot import AS_OF, Sandbox, Snapshot


def closest_approaches_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten objects that came closest to Earth in each year.

    Each object is ranked once per year, however often it is reported.
    """
    return approaches.get_closest_approaches_by_year(Snapshot(spark, data_dir).daily)


def size_hazard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approaches by year, size class and hazard flag, with all subtotals.

    Distinct counts are not additive, so each subtotal has its own exact count.
    """
    return approaches.cube_by_size_and_hazard(Snapshot(spark, data_dir).daily)


def rolling_approach_trend(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct objects over rolling 1-, 7- and 30-day windows for every calendar day.

    This smooths out daily spikes. An object observed on several days counts once per window.
    """
    return approaches.count_rolling_distinct_objects(
        Snapshot(spark, data_dir).daily, Days.through(as_of)
    )


def object_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the intervals between each object's approaches.

    A gap far longer than the object's median suggests missed approaches.
    """
    return approaches.compute_return_intervals(Snapshot(spark, data_dir).daily)


def record_close_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that set a new minimum miss distance for each planet or moon.

    Body names are matched ignoring case and surrounding whitespace.
    """
    return approaches.find_record_close_approaches(Snapshot(spark, data_dir).daily)


def upcoming_hazard_watchlist(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return hazardous objects with a predicted Earth approach.

    Each row includes the next approach date and the closest recorded approach, to help prioritize monitoring.
    """
    snapshot = Snapshot(spark, data_dir)
    return approaches.build_hazard_watchlist(
        snapshot.catalog_pages, snapshot.daily, as_of
    )


def approx_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct objects per month, per year and overall from stored monthly sketches.

    Unlike distinct counts, sketches are mergeable, so longer periods need no rescan.
    """
    monthly = sketches.build_monthly_object_sketches(Snapshot(spark, data_dir).daily)
    return sketches.estimate_distinct_objects(
        Sandbox(spark).table(sketches.OBJECT_SKETCH_TABLE).replace(monthly)
    )


def approx_approach_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate miss distance and speed quantiles by year and hazard flag.

    This takes a single pass, whereas exact quantiles would require a full sort.
    """
    return sketches.estimate_approach_quantiles(Snapshot(spark, data_dir).daily)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent object ids, dates and run ids in the daily staging table.

    These hot keys can cause skew in joins and window functions.
    """
    return sketches.find_frequent_values(
        Snapshot(spark, data_dir).daily, ["id", "date", "run_id"]
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check landed keys against a stored Bloom filter of the staged keys.

    A key that is not in the filter is definitely new and needs no lookup in staging.
    """
    snapshot = Snapshot(spark, data_dir)
    bloom_filter = (
        Sandbox(spark)
        .table(sketches.BLOOM_FILTER_TABLE)
        .replace(build_filter(snapshot.daily, DAILY.key))
    )
    return sketches.probe_bloom_filter(snapshot.feed_documents, bloom_filter)


def object_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids that refer to the same object across id and name changes.

    Counting by the group key avoids double-counting objects.
    """
    snapshot = Snapshot(spark, data_dir)
    return resolve_object_identities(snapshot.daily, snapshot.catalog)


def speed_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible speed range for each orbited body.

    Speeds in the wrong units would distort the mean, so outliers are removed by iterative sigma clipping.
    """
    return sigma_clip_speeds(Snapshot(spark, data_dir).daily)


def hazard_flag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a hazard score for every object, including those the API has not labelled.

    Use the held-out objects to evaluate the scores.
    """
    return models.score_hazard(Snapshot(spark, data_dir).daily)


def magnitude_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's magnitudes, with missing values imputed from size.

    Brightness correlates strongly with size. Known magnitudes are never overwritten.
    """
    return models.impute_magnitudes(Snapshot(spark, data_dir).catalog)


def object_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group objects into five clusters by size, speed and miss distance.

    The clusters give an overview of the population and help isolate unusual objects.
    """
    return models.cluster_objects(Snapshot(spark, data_dir).daily)


def daily_volume_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each day's object count to detect partially loaded days.

    A partially loaded day still has rows, so gap detection would miss it.
    """
    return models.predict_daily_volumes(
        Snapshot(spark, data_dir).daily, Days.through(as_of)
    )
