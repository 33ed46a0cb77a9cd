"""Landing zone planning: API request quota usage and document retention."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neolake.operators import with_preceding
from neolake.schemas import DAILY
from neolake.sources.documents import FETCH_ORDER, THROTTLED
from neolake.sources.feed import flatten_feed


def quota_use_by_day(
    documents: DataFrame, pages: DataFrame, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return each day's peak request count across both endpoints, over a rolling ``period`` ending at each request.

    Comparing the peak with the day's throttled requests reveals the API rate limit. To avoid a range self-join, each
    request adds 1 to a running sum when it is made and subtracts 1 a period later.
    """
    requests = documents.select("fetched_ts", "http_status").union(
        pages.select("fetched_ts", "http_status")
    )
    events = requests.withColumn("expiry", F.col("fetched_ts") + period).selectExpr(
        "http_status", "stack(2, fetched_ts, 1, expiry, -1) AS (moment, step)"
    )
    changes_by_ts = events.groupBy("moment").agg(
        F.expr("sum(step) AS change"),
        F.expr("count_if(step = 1) AS n_requests"),
        F.expr(f"count_if(step = 1 AND http_status = {THROTTLED}) AS n_throttled"),
    )
    return (
        with_preceding(changes_by_ts, [], ["moment"], sums={"before": F.col("change")})
        .filter("n_requests > 0")
        .groupBy(F.to_date("moment").alias("fetch_day"))
        .agg(
            F.expr("sum(n_requests) AS n_requests"),
            F.expr("sum(n_throttled) AS n_throttled"),
            F.expr("max(before + change) AS peak_requests"),
        )
    )


def retention_by_document(documents: DataFrame) -> DataFrame:
    """Return each feed document's size, counts of keys it is the first or latest source for, and a ``keep`` flag.

    Loads read a key from its first document and corrections from its latest. Both therefore produce the same rows
    from the retained documents alone, and the rest can move to cold storage.
    """
    fetch_order = F.struct(*FETCH_ORDER)
    key_counts = (
        flatten_feed(documents)
        .groupBy(*DAILY.key)
        .agg(
            F.array(
                F.min_by("fetch_id", fetch_order), F.max_by("fetch_id", fetch_order)
            ).alias("ends")
        )
        .select(F.posexplode("ends").alias("place", "fetch_id"))
        .groupBy("fetch_id")
        .agg(
            F.expr("count_if(place = 0) AS n_first_keys"),
            F.expr("count_if(place = 1) AS n_latest_keys"),
        )
    )
    return (
        documents.selectExpr("fetch_id", "bigint(octet_length(body)) AS body_bytes")
        .join(key_counts, "fetch_id", "left")
        .fillna(0)
        .withColumn("keep", F.expr("n_first_keys + n_latest_keys > 0"))
    )
