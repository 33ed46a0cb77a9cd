"""Validate approximate queries against exact results, and models against reference results or held-out labels."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from neolake.analytics import queries
from neolake.analytics.models import predict_daily_volumes, score_hazard
from neolake.analytics.outliers import sigma_clip_speeds
from neolake.conventions import FIRST_DAY, Days
from neolake.plain_sql import has_plain_sql, load_plain_sql
from neolake.queries import all_queries
from neolake.schemas import DAILY
from neolake.snapshot import AS_OF
from tests.builders import make_df, staged
from tests.compare import assert_rows_equal, column, run_duckdb, values

CLEAN_DAILY_SQL = f"({load_plain_sql('clean_daily')})"


@pytest.fixture(params=["larger_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_every_query_without_sql_is_tested_here():
    assert all(
        f"test_{name}" in globals() for name in all_queries() if not has_plain_sql(name)
    )


def test_approx_distinct_objects(spark, data_dir):
    periods_sql = f"SELECT unnest([left(date, 7), left(date, 4), 'all']) AS period, id FROM {CLEAN_DAILY_SQL} WHERE day IS NOT NULL"
    exact_sql = f"SELECT period, count(*), count(DISTINCT id) FROM ({periods_sql}) WHERE id IS NOT NULL GROUP BY period"
    actual = values(queries.approx_distinct_objects(spark, data_dir))
    for (*exact_fields, estimate), (*expected, n_objects) in zip(
        actual, values(run_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert exact_fields == expected
        assert estimate == pytest.approx(n_objects, rel=0.03)


def test_approx_approach_quantiles(spark, data_dir):
    groups_sql = f"""
        SELECT year(day), CASE is_potentially_hazardous WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END,
               measure, list(value ORDER BY value)
        FROM {CLEAN_DAILY_SQL} UNPIVOT (value FOR measure IN (miss_distance_km, velocity_kph))
        WHERE day IS NOT NULL AND value > 0 GROUP BY ALL
    """
    actual = values(queries.approx_approach_quantiles(spark, data_dir))
    for row, (*group_key, sorted_values) in zip(
        actual, values(run_duckdb(data_dir, groups_sql)), strict=True
    ):
        assert row[:4] == (*group_key, len(sorted_values))
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            assert estimate in sorted_values
            assert (
                np.searchsorted(sorted_values, estimate, "left")
                <= (quantile + 0.005) * len(sorted_values) + 1
            )
            assert (
                np.searchsorted(sorted_values, estimate, "right")
                >= (quantile - 0.005) * len(sorted_values) - 1
            )


def test_approx_hot_keys(spark, data_dir):
    rows = run_duckdb(data_dir, "SELECT id, date, run_id FROM neo_daily").to_pylist()
    exact_counts = Counter(
        key for row in rows for key in row.items() if key[1] is not None
    )
    estimates = {
        (name, value): count
        for name, value, count in values(queries.approx_hot_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * len(rows)
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.003 * len(rows)
        assert estimate == pytest.approx(exact_counts[key], abs=0.001 * len(rows))


def test_approx_new_key_screen(spark, data_dir):
    actual = queries.approx_new_key_screen(spark, data_dir).toArrow()
    landed_keys_sql = f"SELECT id, date, count(*) AS n_entries FROM ({load_plain_sql('sound_feed_entries')}) GROUP BY ALL"
    assert_rows_equal(actual, run_duckdb(data_dir, landed_keys_sql))
    existing_keys = set(values(run_duckdb(data_dir, "SELECT id, date FROM neo_daily")))
    confusion_matrix = Counter(
        (row[:2] in existing_keys, row[3]) for row in values(actual)
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= max(
        0.01 * confusion_matrix[False, False], 2
    )


def clipped_stats(speeds):
    inliers, n_passes = np.array(speeds), 0
    while n_passes < 20 and inliers.min() < inliers.max():
        log_speeds = np.log10(inliers)
        is_inlier = np.abs(log_speeds - log_speeds.mean()) <= 3 * log_speeds.std()
        if is_inlier.all():
            break
        inliers = inliers[is_inlier]
        n_passes = n_passes + 1
    return (
        len(inliers),
        len(speeds) - len(inliers),
        n_passes,
        inliers.min(),
        inliers.max(),
        10 ** np.log10(inliers).mean(),
    )


def test_speed_outlier_clipping(spark, data_dir):
    speeds_sql = f"""
        SELECT lower(trim(orbiting_body, ' ')), list(velocity_kph) FROM {CLEAN_DAILY_SQL}
        WHERE velocity_kph > 0 AND orbiting_body IS NOT NULL GROUP BY ALL
    """
    expected = [
        pytest.approx((body, *clipped_stats(speeds)))
        for body, speeds in values(run_duckdb(data_dir, speeds_sql))
    ]
    assert values(queries.speed_outlier_clipping(spark, data_dir)) == expected


def test_clipping_stops_after_twenty_passes(spark):
    speeds = (
        [1.0] * 30
        + [10 ** (1e-8 * 2.5**step) for step in range(1, 27)]
        + [10 ** (1e-9 / 3**n) for n in range(9)]
    )
    rows = [staged("a", velocity_kph=speed, orbiting_body="Earth") for speed in speeds]
    assert clipped_stats(speeds)[2] == 20
    assert values(sigma_clip_speeds(make_df(spark, DAILY.columns, rows))) == [
        pytest.approx(("earth", *clipped_stats(speeds)))
    ]


def test_hazard_flag_model(spark, data_dir):
    actual = queries.hazard_flag_model(spark, data_dir).toArrow()
    labels_sql = """
        SELECT id, bool_or(is_potentially_hazardous) AS label, suffix(id, '0') OR suffix(id, '1') AS held_out
        FROM neo_daily WHERE id IS NOT NULL GROUP BY id
    """
    assert_rows_equal(actual, run_duckdb(data_dir, labels_sql))
    assert all(0 <= score <= 1 for score in actual["score"].to_pylist())


def test_hazard_model_meets_min_auc_on_held_out_set(spark, larger_dir):
    predictions = values(
        queries.hazard_flag_model(spark, larger_dir).where("held_out"), "label", "score"
    )
    positive_scores, negative_scores = (
        [score for label, score in predictions if label is target]
        for target in (True, False)
    )
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.82


def test_held_out_labels_do_not_leak_into_scores(spark):
    def compute_scores(held_out_label):
        labels = {n: held_out_label if n % 10 < 2 else n > 40 for n in range(1, 80)}
        rows = [
            staged(str(n), est_diameter_max=n, is_potentially_hazardous=label)
            for n, label in labels.items()
        ]
        return dict(
            values(score_hazard(make_df(spark, DAILY.columns, rows)), "id", "score")
        )

    assert compute_scores(True) == pytest.approx(compute_scores(False))


def test_object_clusters(spark, data_dir):
    features_sql = f"""
        SELECT id, max(est_diameter_max) FILTER (est_diameter_max > 0) AS diameter_m,
               min(velocity_kph) FILTER (velocity_kph > 0) AS speed_kph,
               min(miss_distance_km) FILTER (miss_distance_km > 0) AS closest_km
        FROM {CLEAN_DAILY_SQL} WHERE id IS NOT NULL GROUP BY id HAVING diameter_m + speed_kph + closest_km IS NOT NULL
    """
    actual = queries.object_clusters(spark, data_dir).toArrow()
    assert_rows_equal(actual, run_duckdb(data_dir, features_sql))
    assert set(actual["cluster_no"].to_pylist()) <= set(range(5))


def test_clusters_are_compact_and_well_separated(spark, larger_dir):
    clusters_pdf = queries.object_clusters(spark, larger_dir).toPandas()
    points = np.log10(
        clusters_pdf[["diameter_m", "speed_kph", "closest_km"]].to_numpy()
    )
    points, labels = (points - points.mean(axis=0)) / points.std(axis=0), clusters_pdf[
        "cluster_no"
    ].to_numpy()
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    nearest_centroid = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert np.square(points - centroids[labels]).sum() <= 0.55 * np.square(points).sum()


def test_daily_volume_model(spark, data_dir):
    counts = dict(
        values(
            run_duckdb(
                data_dir,
                f"SELECT day, count(DISTINCT id) FROM {CLEAN_DAILY_SQL} GROUP BY day",
            )
        )
    )
    t = np.arange((AS_OF - FIRST_DAY).days + 1)
    n_objects = np.array(
        [counts.get(FIRST_DAY + timedelta(days=int(offset)), 0) for offset in t]
    )
    _, observed, predicted, low_volume_flags = zip(
        *values(queries.daily_volume_model(spark, data_dir))
    )
    assert list(observed) == n_objects.tolist()
    if (has_objects := n_objects > 0).sum() < 30:
        assert set(predicted) == set(low_volume_flags) == {None}
    else:
        features = np.column_stack(
            [t**0, t, np.sin(math.tau * t / 365.25), np.cos(math.tau * t / 365.25)]
        )
        fitted = np.exp(
            features
            @ np.linalg.lstsq(features[has_objects], np.log(n_objects[has_objects]))[0]
        )
        assert predicted == pytest.approx(fitted, rel=1e-9)
        assert list(low_volume_flags) == (n_objects < fitted / 2).tolist()


@pytest.mark.parametrize(
    ("n_last_day", "short"), [(8, []), (1, [FIRST_DAY + timedelta(days=39 * 50)])]
)
def test_partially_loaded_day_is_flagged_as_low_volume(spark, n_last_day, short):
    daily_counts = {
        (FIRST_DAY + timedelta(days=n * 50)).isoformat(): 8 if n < 39 else n_last_day
        for n in range(40)
    }
    rows = [
        staged(key, day)
        for day, count in daily_counts.items()
        for key in [None, "0", *map(str, range(count))]
    ]
    volumes_df = predict_daily_volumes(
        make_df(spark, DAILY.columns, [*rows, staged("a", "no day")]),
        Days.through(AS_OF),
    )
    assert (
        column(volumes_df.where("n_objects > 0 AND looks_short"), "approach_day")
        == short
    )
