"""Validation rules checked on daily staging before the warehouse build, and root cause analysis of duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.functions import is_positive, is_true, valid_day
from neolake.operators import lookup, repeated_rows
from neolake.schemas import DAILY, LEDGER
from neolake.scratch import materialize
from neolake.storage.lake import Lake

RULE_FINDINGS = "tech.rule_findings"


def row_rules() -> dict[str, Column]:
    """Return the predicates each row must satisfy, keyed by the finding name reported on failure."""
    has_positive_diameters = is_positive("est_diameter_min") & is_positive(
        "est_diameter_max"
    )
    return {
        "blank_id": F.expr("trim(id) != ''"),
        "bad_day": valid_day("date").isNotNull(),
        "date_mismatch": F.expr("close_approach_date = date"),
        "bad_diameter": has_positive_diameters
        & F.expr("est_diameter_min <= est_diameter_max"),
        "bad_speed": is_positive("velocity_kph"),
        "bad_distance": is_positive("miss_distance_km"),
    }


def check_staging(lake: Lake) -> DataFrame:
    """Run :func:`find_rule_violations` on daily staging, overwrite ``tech.rule_findings`` and return its contents."""
    return lake.table(RULE_FINDINGS).replace(
        find_rule_violations(lake.read(DAILY), lake.read(LEDGER))
    )


def find_rule_violations(staged_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one finding per row and violated rule: a row-level rule, ``repeated_key`` or ``unknown_run``.

    Row-level rules need no shuffle, and the other two shuffle only key and lineage columns.
    """
    keys_df = staged_df.select(*DAILY.key, "run_id")
    violations = F.array(
        *[F.when(~is_true(predicate), rule) for rule, predicate in row_rules().items()]
    )
    staged_runs = (
        keys_df.select("run_id")
        .distinct()
        .join(runs.select("run_id", "run_name"), "run_id", "left")
    )
    # Materialize for accurate size statistics, so a small set of unknown runs is broadcast regardless of ledger size.
    unknown_runs = materialize(staged_runs.filter("run_name IS NULL").select("run_id"))
    return (
        staged_df.select(*keys_df.columns, F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
        .unionByName(
            repeated_rows(keys_df, DAILY.key).withColumn("rule", F.lit("repeated_key"))
        )
        .unionByName(
            lookup(keys_df, unknown_runs, LEDGER.key, "left_semi").withColumn(
                "rule", F.lit("unknown_run")
            )
        )
    )


def classify_duplicates(staged_df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each duplicate key in staging with its ``cause``.

    The cause is ``same_run`` if one run wrote all duplicates, as for an entry listed twice. Otherwise it depends on the
    first run to write the key: ``open_run`` if it has no end time in the ledger, ``overlap`` if all other writers
    started before it ended, and ``reloaded`` if one started later and should have detected the existing key.
    """
    duplicates = (
        staged_df.groupBy(*DAILY.key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("run_id").alias("n_runs"),
            F.min(F.struct("run_created_d", "run_id"))["run_id"].alias("run_id"),
            F.max("run_created_d").alias("last_loaded_ts"),
        )
        .filter("n_rows > 1")
    )
    cause = (
        F.when(F.col("n_runs") == 1, "same_run")
        .when(F.isnull("run_end_ts"), "open_run")
        .when(F.col("last_loaded_ts") < F.col("run_end_ts"), "overlap")
        .otherwise("reloaded")
    )
    return lookup(
        materialize(duplicates), runs.select("run_id", "run_end_ts"), LEDGER.key
    ).select(
        *DAILY.key,
        "n_rows",
        "n_runs",
        F.col("run_id").alias("first_run_id"),
        "last_loaded_ts",
        cause.alias("cause")
    )
