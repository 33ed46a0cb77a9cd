"""Ledger reports. Each takes a ``runs`` DataFrame with one row per run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neolake.conventions import DAILY_LOAD, FAILED, SCHEDULE_TIMEZONE, SUCCESS, Days
from neolake.functions import date_text_within, short_message, valid_day, within
from neolake.ledger.runs import get_successful_runs
from neolake.operators import with_preceding


def summarize_runs(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, reported rows, times and durations by load and status, ignoring negative durations."""
    seconds = F.expr(
        "IF(run_end_ts >= run_start_ts, CAST(run_end_ts - run_start_ts AS decimal(19, 6)), NULL)"
    )
    return runs.groupBy("run_name", "run_status").agg(
        F.count("*").alias("n_runs"),
        F.sum("records_inserted").alias("records_inserted"),
        F.min("run_start_ts").alias("first_start_ts"),
        F.max("run_end_ts").alias("last_end_ts"),
        F.avg(seconds.cast("double")).alias("avg_seconds"),
        F.max(seconds.cast("double")).alias("max_seconds"),
    )


def count_rows_per_run(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows per ``run_id`` across both staging tables as ``stored_rows``."""
    run_ids = daily.select("run_id").unionByName(catalog.select("run_id"))
    return run_ids.groupBy("run_id").agg(F.count("*").alias("stored_rows"))


def reconcile_row_counts(
    runs: DataFrame, daily: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compare each run's reported and stored row counts, including runs missing from the ledger."""
    reported_counts = runs.selectExpr(
        "run_id", "run_status", "bigint(records_inserted) AS claimed_rows"
    )
    verdict = F.expr(f"""
        CASE WHEN run_status IS NULL THEN 'unlogged'
             WHEN run_status != '{SUCCESS}' AND stored_rows > 0 THEN 'partial'
             WHEN claimed_rows > stored_rows THEN 'overstated'
             WHEN claimed_rows < stored_rows THEN 'understated'
             ELSE 'ok' END
    """)
    joined = reported_counts.join(count_rows_per_run(daily, catalog), "run_id", "full")
    return joined.fillna({"stored_rows": 0}).withColumn("verdict", verdict)


def count_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Return runs that overlapped with other runs of the same load, with their overlap counts.

    A sweep line over start and end events avoids a self-join. For each run, it counts the runs that started before
    it ended, then subtracts those that had ended by its start and the run itself. End events sort first on equal
    timestamps, so back-to-back runs do not overlap.
    """
    run_columns = ["run_id", "run_name", "run_start_ts", "run_end_ts"]
    events = runs.filter("run_end_ts > run_start_ts").selectExpr(
        *run_columns,
        "stack(2, run_start_ts, true, run_end_ts, false) AS (moment, is_start)",
    )
    running_counts = with_preceding(
        events,
        ["run_name"],
        ["moment", "is_start", "run_id"],
        sums={"started": F.expr("int(is_start)"), "ended": F.expr("int(NOT is_start)")},
    )
    n_overlapping = F.expr("sum(IF(is_start, -ended, started)) - 1").alias(
        "n_overlapping"
    )
    return (
        running_counts.groupBy(*run_columns)
        .agg(n_overlapping)
        .filter("n_overlapping > 0")
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each load's streaks of consecutive failures and the successful run that ended each streak.

    Runs are grouped by their number of preceding successes, which a streak shares only with its recovery run.
    """
    finished_runs = runs.filter(F.col("run_status").isin(SUCCESS, FAILED)).select(
        "run_name",
        "run_id",
        "run_start_ts",
        "run_end_ts",
        (F.col("run_status") == FAILED).alias("failed"),
    )
    runs_with_streak_id = with_preceding(
        finished_runs,
        ["run_name"],
        ["run_start_ts", "run_id"],
        sums={"streak": F.expr("int(NOT failed)")},
    )
    streaks = runs_with_streak_id.groupBy("run_name", "streak").agg(
        F.expr(
            "min_by(run_id, (run_start_ts, run_id)) FILTER (WHERE failed) AS first_run_id"
        ),
        F.expr("min(run_start_ts) FILTER (WHERE failed) AS first_start_ts"),
        F.expr("max(run_start_ts) FILTER (WHERE failed) AS last_start_ts"),
        F.expr("count_if(failed) AS n_failed"),
        F.expr("max(run_id) FILTER (WHERE NOT failed) AS recovered_run_id"),
        F.expr("max(run_end_ts) FILTER (WHERE NOT failed) AS recovered_ts"),
    )
    return streaks.filter("n_failed > 0").drop("streak")


def failure_cause(message: Column | str) -> Column:
    """Normalize a message: take its first line, lowercase it, replace numbers with ``#`` and collapse spaces."""
    first_line = F.substring_index(
        short_message(F.coalesce(message, F.lit(""))), "\n", 1
    )
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(first_line), "[0-9]+", "#"), " +", " "
        )
    )


def group_failure_causes(runs: DataFrame, reports: DataFrame) -> DataFrame:
    """Count distinct failed runs by load and cause across the ledger and reports, with first and last start times."""
    columns = ["run_id", "run_name", "run_status", "run_message", "run_start_ts"]
    failures = (
        runs.select(*columns)
        .unionByName(reports.select(*columns))
        .filter(F.col("run_status") == FAILED)
    )
    return failures.groupBy(
        "run_name", failure_cause("run_message").alias("cause")
    ).agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.min("run_start_ts").alias("first_start_ts"),
        F.max("run_start_ts").alias("last_start_ts"),
    )


def find_skipped_days(runs: DataFrame, daily: DataFrame, date_range: Days) -> DataFrame:
    """Find days skipped because a successful daily run ended on a later date than it started.

    A run requests data through its start date, so a watermark derived from its end time leaves a gap. Runs logged with
    a mode record the last day they covered, leave no gap, and are excluded. A day is ``covered`` if another run
    started on it.
    """
    successful_runs = get_successful_runs(runs, DAILY_LOAD).withColumn(
        "start_day", F.to_date("run_start_ts")
    )
    gap_start = F.greatest(F.date_add("start_day", 1), F.lit(date_range.first))
    gap_end = F.least(F.to_date("run_end_ts"), F.lit(date_range.last))
    covered_days = successful_runs.selectExpr(
        "start_day AS skipped_day", "true AS covered"
    ).distinct()
    staged_counts = (
        daily.filter(date_text_within("date", date_range))
        .groupBy("date")
        .agg(valid_day("date").alias("skipped_day"), F.count("*").alias("staged_rows"))
        .dropna()
    )
    # Both lookups are safe to broadcast: each has at most one row per day in the range.
    return (
        successful_runs.filter(F.isnull("run_mode") & (gap_start <= gap_end))
        .select(
            "run_id", F.explode(F.sequence(gap_start, gap_end)).alias("skipped_day")
        )
        .join(
            F.broadcast(covered_days.filter(within("skipped_day", date_range))),
            "skipped_day",
            "left",
        )
        .join(F.broadcast(staged_counts), "skipped_day", "left")
        .selectExpr(
            "run_id",
            "skipped_day",
            "covered IS TRUE AS covered",
            "zeroifnull(staged_rows) AS staged_rows",
        )
    )


def compute_daily_freshness(
    runs: DataFrame, date_range: Days, timezone: str = SCHEDULE_TIMEZONE
) -> DataFrame:
    """Compute starts, successes and days since the last success, per load and day in the schedule's time zone."""

    def to_local_date(utc_column: str) -> Column:
        return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_column))

    starts = runs.select(
        "run_name", to_local_date("run_start_ts").alias("local_day"), "run_start_ts"
    )
    successes = runs.filter(
        (F.col("run_status") == SUCCESS) & F.isnotnull("run_end_ts")
    )
    successes = successes.select(
        "run_name", to_local_date("run_end_ts").alias("local_day"), "run_end_ts"
    )
    all_dates = F.explode(F.sequence(F.lit(date_range.first), F.lit(date_range.last)))
    date_spine = runs.select("run_name").distinct().withColumn("local_day", all_dates)

    events = starts.unionByName(successes, allowMissingColumns=True).unionByName(
        date_spine, allowMissingColumns=True
    )
    daily_stats = events.groupBy("run_name", "local_day").agg(
        F.count("run_start_ts").alias("n_started"),
        F.count("run_end_ts").alias("n_succeeded"),
        F.max("run_end_ts").alias("last_success_ts"),
    )
    # Window partitions stay small: each load now has one row per calendar day, regardless of its run count.
    cumulative_window = Window.partitionBy("run_name").orderBy("local_day")
    return (
        daily_stats.withColumn(
            "last_success_ts", F.max("last_success_ts").over(cumulative_window)
        )
        .filter(within("local_day", date_range))
        .withColumn(
            "days_behind", F.datediff("local_day", to_local_date("last_success_ts"))
        )
    )
