"""Streaming aggregations and alerts. None uses a watermark, so arbitrarily late data still updates its day or object.

State is one small row per day, per object or per object and day, and is partially aggregated on the map side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from neolake.conventions import HAZARD_DISTANCE_KM
from neolake.frames import cached
from neolake.functions import is_earth, is_true, positive
from neolake.operators import key_bytes, lookup, narrow_to, unseen_first_copies
from neolake.schemas import CATALOG, DAILY
from neolake.sources.catalog import parse_catalog_metadata
from neolake.sources.documents import FETCH_ORDER, OK, THROTTLED
from neolake.sources.feed import flatten_feed, skim_feed
from neolake.storage.lake import Lake
from neolake.storage.upkeep import compact_if_needed
from neolake.streaming.sinks import AggregateTable, checkpointed_writer, for_each_batch

DAILY_FACTS = "dwh.live_approach_daily"
OBJECTS = AggregateTable("dwh.live_object", ["id"])
FETCH_HEALTH = AggregateTable("tech.fetch_health", ["source", "fetch_day"])

ALERTS = "dwh.hazard_alert"
ALERT_COLUMNS = {
    "id": "string",
    "date": "string",
    "in_catalog": "boolean",
    "catalog_hazardous": "boolean",
    "fetch_id": "bigint",
    "miss_distance_km": "double",
}


def follow_daily_facts(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain :func:`live_daily_facts`: entry count, exact object count, min miss distance and max velocity per day.

    Structured Streaming has no exact distinct count. Besides the daily totals, the state therefore tracks the batch
    timestamps for each object and day, and each batch increments the stored counts by the objects first seen in it.
    """

    def get_timestamp_if_unique(batch_ts: Column) -> Column:
        return F.when(F.min(batch_ts) == F.max(batch_ts), F.min(batch_ts))

    entries = flatten_feed(documents).withColumn("batch_ts", F.current_timestamp())
    state = entries.groupingSets([["day"], ["day", "id"]], "day", "id").agg(
        F.count("*").alias("n_entries"),
        get_timestamp_if_unique(F.col("batch_ts")).alias("seen_ts"),
        get_timestamp_if_unique(
            F.when(F.col("is_potentially_hazardous"), F.col("batch_ts"))
        ).alias("hazardous_ts"),
        F.min(positive("miss_distance_km")).alias("closest_miss_km"),
        F.max(positive("velocity_kph")).alias("max_velocity_kph"),
    )
    changes = state.selectExpr(
        "day AS approach_day",
        "n_entries",
        "IF(id IS NOT NULL AND seen_ts = current_timestamp(), 1L, 0L) AS n_objects",
        "IF(id IS NOT NULL AND hazardous_ts = current_timestamp(), 1L, 0L) AS n_hazardous",
        "closest_miss_km",
        "max_velocity_kph",
    )
    fact_table = lake.table(DAILY_FACTS)
    fact_table.create({**dict(changes.dtypes), "batch_id": "bigint"})

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        fact_table.rewrite(lambda existing: _merge_batch(existing, batch_df, batch_id))

    return (
        checkpointed_writer(changes, lake, DAILY_FACTS)
        .outputMode("update")
        .foreachBatch(write_batch)
    )


def live_daily_facts(lake: Lake) -> DataFrame:
    """Read the daily facts written so far by :func:`follow_daily_facts`."""
    return lake.table(DAILY_FACTS).read().drop("batch_id")


def _merge_batch(facts: DataFrame, batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Idempotently merge a batch into the facts (one row per day), skipping days it has already been applied to.

    Object counts are increments and are summed. Entry counts are running totals, so the max is the latest daily total.
    """
    unapplied = batch_df.join(
        facts.filter(F.col("batch_id") >= batch_id), "approach_day", "left_anti"
    )
    return (
        facts.unionByName(unapplied.withColumn("batch_id", F.lit(batch_id)))
        .groupBy("approach_day")
        .agg(
            F.max("n_entries").alias("n_entries"),
            F.sum("n_objects").alias("n_objects"),
            F.sum("n_hazardous").alias("n_hazardous"),
            F.min("closest_miss_km").alias("closest_miss_km"),
            F.max("max_velocity_kph").alias("max_velocity_kph"),
            F.max("batch_id").alias("batch_id"),
        )
    )


def track_objects(documents: DataFrame, lake: Lake) -> DataStreamWriter:
    """Maintain ``OBJECTS``: entry count, first and last day, latest description and closest approach per object."""
    description = F.struct(
        "day", *FETCH_ORDER, -F.col("entry_no"), "name", "is_potentially_hazardous"
    )
    approach = F.when(
        positive("miss_distance_km").isNotNull(), F.struct("miss_distance_km", "day")
    )
    entries = flatten_feed(documents).filter("id IS NOT NULL")
    state = entries.groupBy("id").agg(
        F.count("*").alias("n_entries"),
        F.min("day").alias("first_day"),
        F.max(description).alias("latest"),
        F.min(approach).alias("closest"),
    )
    objects = state.selectExpr(
        "id",
        "n_entries",
        "first_day",
        "latest.day AS last_day",
        "latest.name",
        "latest.is_potentially_hazardous",
        "closest.miss_distance_km AS closest_miss_km",
        "closest.day AS closest_day",
    )
    return OBJECTS.follow(objects, lake)


def watch_fetches(
    documents: DataFrame, pages: DataFrame, lake: Lake
) -> DataStreamWriter:
    """Maintain ``FETCH_HEALTH``: request outcome counts per endpoint and day."""

    def select_responses(source: str, parsed: DataFrame) -> DataFrame:
        return parsed.select(
            F.lit(source).alias("source"),
            F.to_date("fetched_ts").alias("fetch_day"),
            F.octet_length("body").alias("size"),
            "http_status",
            "reason",
        )

    responses = select_responses("feed", skim_feed(documents)).union(
        select_responses("catalog", parse_catalog_metadata(pages))
    )
    metrics = responses.groupBy(*FETCH_HEALTH.key).agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(reason IS NULL) AS n_readable"),
        F.expr("count_if(reason = 'bad_body') AS n_bad_body"),
        F.expr(f"count_if(http_status = {THROTTLED}) AS n_throttled"),
        F.expr("count_if(http_status IS NULL) AS n_no_answer"),
        F.expr(f"count_if(http_status NOT IN ({OK}, {THROTTLED})) AS n_other_error"),
        F.expr("sum(zeroifnull(size)) AS body_bytes"),
    )
    return FETCH_HEALTH.follow(metrics, lake)


def raise_alerts(
    documents: DataFrame, lake: Lake, within_km: float = HAZARD_DISTANCE_KM
) -> DataStreamWriter:
    """Append one alert per close Earth approach of an object flagged hazardous in its feed entry or catalog staging.

    Each batch inserts only keys missing from the alert table, so replays do not create duplicate alerts.
    """
    distance = F.col("miss_distance_km")
    is_close_approach = (
        F.isnotnull("id")
        & (distance > 0)
        & (distance <= within_km)
        & is_earth("orbiting_body")
    )
    dedup_order = [*FETCH_ORDER, "entry_no"]
    close_approaches = flatten_feed(documents).filter(is_close_approach)
    alerts = lake.table(ALERTS)
    alerts.create(ALERT_COLUMNS)

    def write_alerts(batch_df: DataFrame) -> None:
        with cached(batch_df):
            n_bytes = batch_df.agg(key_bytes(DAILY.key)).first()[0]
            catalog = narrow_to(lake.read(CATALOG), batch_df, CATALOG.key, n_bytes)
            hazard_flags = catalog.groupBy("id").agg(
                F.bool_or(is_true("is_potentially_hazardous")).alias("rating")
            )
            candidates = (
                lookup(batch_df, hazard_flags, CATALOG.key)
                .filter("is_potentially_hazardous OR rating")
                .withColumns(
                    {
                        "in_catalog": F.isnotnull("rating"),
                        "catalog_hazardous": is_true("rating"),
                    }
                )
            )

            def get_new_alerts(existing: DataFrame) -> DataFrame:
                return unseen_first_copies(
                    candidates,
                    narrow_to(existing, batch_df, DAILY.key, n_bytes),
                    DAILY.key,
                    dedup_order,
                )

            alerts.extend(get_new_alerts)
        compact_if_needed(alerts)

    alert_inputs = close_approaches.select(
        *DAILY.key, *dedup_order, "miss_distance_km", "is_potentially_hazardous"
    )
    return for_each_batch(alert_inputs, lake, ALERTS, write_alerts)
