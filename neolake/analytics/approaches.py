"""Reports on staged close-approach data.

Each report aggregates to one row per object and day, or a coarser grain, before applying window functions. Window
sizes are therefore bounded by the number of days, regardless of skew in objects or orbited bodies.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neolake.conventions import Days
from neolake.functions import (
    calendar,
    clean_text,
    date_text_within,
    hazard_label,
    is_earth,
    is_positive,
    over_calendar,
    positive,
    valid_day,
    within,
)
from neolake.operators import first_per_key, table_order
from neolake.sources.catalog import flatten_catalog, latest_per_object
from neolake.warehouse.cleaning import dated, filter_identified_rows

# Inclusive lower bound of each size class, as a mean diameter in metres.
SIZE_CLASS_LOWER_BOUNDS = {"small": 0, "medium": 25, "large": 140, "giant": 1000}


def get_closest_approaches_by_year(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` objects that came closest to Earth in each year, with their closest approach."""
    approaches = filter_identified_rows(
        daily.filter(is_positive("miss_distance_km") & is_earth("orbiting_body"))
    )
    closest = first_per_key(
        approaches.select(
            F.year("approach_day").alias("year"),
            "id",
            "approach_day",
            "miss_distance_km",
        ),
        ["year", "id"],
        ["miss_distance_km", "approach_day"],
    )
    # Filtering on the rank lets each task keep only its local top N before the shuffle by year.
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy("miss_distance_km", "id")
    )
    ranked = closest.select(
        "year", rank.alias("place"), "id", "approach_day", "miss_distance_km"
    )
    return ranked.filter(F.col("place") <= top_n)


def size_class() -> Column:
    """Return the size class for a row's mean diameter, or ``unknown`` if either diameter is missing or invalid."""
    diameter = (positive("est_diameter_min") + positive("est_diameter_max")) / 2
    cases = [
        F.when(diameter >= lower_bound, name)
        for name, lower_bound in SIZE_CLASS_LOWER_BOUNDS.items()
    ]
    return F.coalesce(*reversed(cases), F.lit("unknown"))


def cube_by_size_and_hazard(daily: DataFrame) -> DataFrame:
    """Cube row count, distinct objects and mean speed by year, size class and hazard flag; label subtotals ``all``.

    A distinct count under ``cube`` would shuffle every id eight times. Instead, each (size, hazard) pair maps to a bit
    in a 15-bit mask, objects are counted per mask, and each subtotal sums the counts whose masks overlap its own.
    """
    dimensions = {
        "year": F.substring("date", 1, 4),
        "size_class": size_class(),
        "hazard": hazard_label("is_potentially_hazardous"),
    }
    size_index = F.array_position(
        F.lit(list(SIZE_CLASS_LOWER_BOUNDS)), F.col("size_class")
    )
    hazard_index = F.array_position(F.lit(["yes", "no"]), F.col("hazard"))
    bitmask = F.call_function(
        "shiftleft", F.lit(1), (size_index * 3 + hazard_index).cast("int")
    )
    encoded = (
        dated(daily)
        .withColumns(dimensions)
        .withColumns({"bits": bitmask, "speed": positive("velocity_kph")})
    )

    totals = (
        encoded.groupBy(*dimensions, "bits")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum("speed").alias("speeds"),
            F.count("speed").alias("n_speeds"),
        )
        .cube(*dimensions)
        .agg(
            F.bit_or("bits").alias("covered"),
            F.sum("n_rows").alias("n_rows"),
            F.try_divide(F.sum("speeds"), F.sum("n_speeds")).alias("avg_velocity_kph"),
        )
        .fillna("all")
    )
    counts_by_bitmask = (
        encoded.filter("id IS NOT NULL")
        .groupingSets([["id", "year"], ["id"]], "id", "year")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("year", "bits")
        .agg(F.count("*").alias("n_alike"))
        .fillna("all")
    )
    return (
        totals.join(counts_by_bitmask, "year", "left")
        .groupBy(*dimensions)
        .agg(
            F.first("n_rows").alias("n_rows"),
            F.expr("sum(IF(bits & covered != 0, n_alike, 0)) AS n_objects"),
            F.first("avg_velocity_kph").alias("avg_velocity_kph"),
        )
    )


def count_rolling_distinct_objects(daily: DataFrame, date_range: Days) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct object counts and the 30-day minimum miss distance per day.

    To avoid exploding rows into every window they fall in, each observation opens an interval that ends when the window
    expires or the object is next observed. The counts are running sums of +1/-1 deltas at the interval boundaries.
    """
    metrics = {
        "objects_1d": (1, "true"),
        "objects_7d": (7, "true"),
        "objects_30d": (30, "true"),
    }
    metrics["hazardous_30d"] = (30, "hazardous")
    scan_range = Days(date_range.first - timedelta(days=29), date_range.last)

    observed = filter_identified_rows(
        daily.filter(date_text_within("date", scan_range))
    ).groupBy("id", "approach_day")
    observed = observed.agg(
        F.bool_or("is_potentially_hazardous").alias("hazardous"),
        F.min(positive("miss_distance_km")).alias("closest"),
    )
    lookahead = (
        Window.partitionBy("id")
        .orderBy(F.desc("approach_day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = []
    for name, (window_days, predicate) in metrics.items():
        next_day = F.min(F.when(F.expr(predicate), F.col("approach_day"))).over(
            lookahead
        )
        interval_end = F.when(
            F.expr(predicate),
            F.least(F.date_add("approach_day", window_days), next_day),
        )
        intervals.append(interval_end.alias(name))
    intervals = (
        observed.select("approach_day", "closest", *intervals)
        .unpivot(["approach_day", "closest"], list(metrics), "measure", "until")
        .filter("until IS NOT NULL")
    )
    deltas = intervals.selectExpr(
        "measure",
        "stack(2, approach_day, 1, closest, until, -1, NULL) AS (day, step, closest)",
    )
    daily_deltas = deltas.groupBy(F.col("day").alias("approach_day")).agg(
        *[
            F.expr(f"sum(step) FILTER (WHERE measure = '{name}') AS {name}")
            for name in metrics
        ],
        F.min("closest").alias("closest"),
    )

    running_window = over_calendar("approach_day")
    date_spine = calendar(daily.sparkSession, scan_range, "approach_day").join(
        daily_deltas, "approach_day", "left"
    )
    return date_spine.select(
        "approach_day",
        *[
            F.sum(F.zeroifnull(name)).over(running_window).alias(name)
            for name in metrics
        ],
        F.min("closest")
        .over(running_window.rowsBetween(-29, 0))
        .alias("closest_30d_km"),
    ).filter(within("approach_day", date_range))


def compute_return_intervals(daily: DataFrame) -> DataFrame:
    """Summarize the gaps between approach days for each object observed on at least two days."""
    object_days = filter_identified_rows(daily).select("id", "approach_day").distinct()
    next_day = F.lead("approach_day").over(
        Window.partitionBy("id").orderBy("approach_day")
    )
    gaps = object_days.withColumn("next_day", next_day).filter("next_day IS NOT NULL")
    return (
        gaps.withColumn("gap", F.datediff("next_day", "approach_day"))
        .groupBy("id")
        .agg(
            F.expr("count(*) + 1 AS n_days"),
            F.expr("min(approach_day) AS first_day"),
            F.expr("max(next_day) AS last_day"),
            F.expr("min(gap) AS min_gap_days"),
            F.expr("max(gap) AS max_gap_days"),
            F.expr("median(gap) AS median_gap_days"),
            F.expr("min_by(approach_day, (-gap, approach_day)) AS longest_gap_start"),
        )
    )


def find_record_close_approaches(daily: DataFrame) -> DataFrame:
    """Return the days that set a new minimum miss distance for each orbited body."""
    valid = dated(
        daily.filter(is_positive("miss_distance_km") & F.isnotnull("orbiting_body"))
    )
    valid = valid.select(
        clean_text("orbiting_body").alias("orbiting_body"),
        "approach_day",
        "miss_distance_km",
        "id",
    )
    closest = first_per_key(
        valid,
        ["orbiting_body", "approach_day"],
        table_order(["miss_distance_km", "id"]),
    )
    lookback = (
        Window.partitionBy("orbiting_body")
        .orderBy("approach_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_min = closest.withColumn(
        "previous_record_km", F.min("miss_distance_km").over(lookback)
    )
    return with_previous_min.filter(
        "previous_record_km IS NULL OR miss_distance_km < previous_record_km"
    )


def build_hazard_watchlist(
    pages: DataFrame, daily: DataFrame, as_of: date
) -> DataFrame:
    """Return hazardous objects predicted to approach Earth after ``as_of``, with their closest recorded approach."""
    earth_approaches = F.filter(
        "approaches", lambda approach: is_earth(approach.orbiting_body)
    )
    days = F.transform(
        earth_approaches, lambda approach: valid_day(approach.close_approach_date)
    )
    future_days = F.when(
        F.col("is_potentially_hazardous"),
        F.array_distinct(F.filter(days, lambda day: day > as_of)),
    )
    entries = flatten_catalog(pages, read_approaches=True).withColumn(
        "future", future_days
    )
    upcoming = latest_per_object(entries).select(
        "id",
        "name",
        "est_diameter_max",
        F.array_min("future").alias("next_approach_day"),
        F.array_size("future").cast("bigint").alias("n_future_days"),
    )
    closest_past = daily.filter(
        is_positive("miss_distance_km") & is_earth("orbiting_body")
    ).groupBy("id")
    closest_past = closest_past.agg(F.min("miss_distance_km").alias("closest_past_km"))
    return upcoming.filter("n_future_days > 0").join(closest_past, "id", "left")
