"""Lightweight models of the staged data, fitted by distributed aggregation and applied as column expressions."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neolake.conventions import HAZARD_DIAMETER_M, HAZARD_DISTANCE_KM, Days
from neolake.functions import calendar, date_text_within, finite, positive
from neolake.scratch import materialize
from neolake.warehouse.cleaning import dated

DAYS_PER_YEAR = 365.25
MIN_DAYS_TO_FIT = 30


def score_hazard(daily: DataFrame) -> DataFrame:
    """Predict each object's hazard probability by logistic regression on its size, speed and miss distance.

    ``label`` is true if any of the object's rows is flagged hazardous. Objects whose id ends in 0 or 1 are ``held_out``
    for evaluation. Like unlabelled objects, they are scored but excluded from training.
    """
    size = F.log10(
        F.coalesce(positive("est_diameter_max"), positive("est_diameter_min"))
    )
    speed = F.log10(positive("velocity_kph"))
    distance = F.log10(positive("miss_distance_km"))
    inputs = {
        "size": F.avg(size),
        "speed": F.avg(speed),
        "distance": F.avg(distance),
        "closest": F.min(distance),
    }
    # The hazard flag is threshold-based, so add piecewise-linear features with a knot at each threshold.
    for name, threshold in {
        "size": HAZARD_DIAMETER_M,
        "closest": HAZARD_DISTANCE_KM,
    }.items():
        inputs[f"{name}_from_limit"] = F.abs(inputs[name] - math.log10(threshold))
    objects = daily.filter("id IS NOT NULL").groupBy("id")
    objects = objects.agg(
        F.bool_or("is_potentially_hazardous").alias("label"),
        F.substring("id", -1, 1).isin("0", "1").alias("held_out"),
        *[expr.alias(name) for name, expr in inputs.items()],
    )
    # Fill nulls with zero and add a missing-value indicator, whose coefficient compensates for the missing input.
    features = [
        feature
        for name in inputs
        for feature in (F.zeroifnull(name), F.isnull(name).cast("double"))
    ]
    objects = materialize(objects)

    training = _build_training_data(
        objects.filter("label IS NOT NULL AND NOT held_out"),
        F.col("label").cast("double"),
        features,
    )
    base_rate = training.agg(F.avg("label")).first()[0]
    if base_rate in (None, 0.0, 1.0):
        score = F.lit(0.5 if base_rate is None else base_rate)
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(training)
        score = 1 / (1 + F.exp(-_linear_predictor(model, features)))
    return objects.select("id", "label", "held_out", score.alias("score"))


def impute_magnitudes(catalog: DataFrame) -> DataFrame:
    """Impute missing magnitudes by least-squares regression of magnitude on log mean diameter."""
    x = F.log10((positive("est_diameter_min") + positive("est_diameter_max")) / 2)
    df = catalog.select(
        "id",
        "run_id",
        finite("absolute_magnitude_h").alias("absolute_magnitude_h"),
        x.alias("x"),
    )
    training = df.filter("absolute_magnitude_h IS NOT NULL AND x IS NOT NULL")
    fit = training.selectExpr(
        "regr_intercept(absolute_magnitude_h, x) AS intercept",
        "regr_slope(absolute_magnitude_h, x) AS slope",
        "min(x) < max(x) AS determined",
    ).first()
    predicted = (
        F.col("x") * fit.slope + fit.intercept
        if fit.determined
        else F.lit(None).cast("double")
    )
    imputed = F.coalesce("absolute_magnitude_h", predicted)
    return df.withColumns({"predicted_h": predicted, "filled_h": imputed}).drop("x")


def cluster_objects(daily: DataFrame, n_clusters: int = 5, seed: int = 7) -> DataFrame:
    """Cluster objects by k-means on the standardised logs of their size, minimum speed and minimum miss distance."""
    features = {
        "diameter_m": F.max(positive("est_diameter_max")),
        "speed_kph": F.min(positive("velocity_kph")),
        "closest_km": F.min(positive("miss_distance_km")),
    }
    objects = materialize(
        daily.groupBy("id")
        .agg(*[expr.alias(name) for name, expr in features.items()])
        .dropna()
    )
    log_features = [F.log10(name) for name in features]
    stats = objects.agg(
        *[F.struct(F.avg(x), F.stddev_pop(x)) for x in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return objects.withColumn("cluster_no", F.lit(0))

    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    training = objects.withColumn("features", _to_feature_vector(scaled))
    model = KMeans(
        k=n_clusters, seed=seed, maxIter=30, tol=0.02, predictionCol="cluster_no"
    ).fit(training)
    return model.transform(training).drop("features")


def predict_daily_volumes(daily: DataFrame, date_range: Days) -> DataFrame:
    """Predict daily object counts from trend and seasonality; flag days below half the prediction ``looks_short``."""
    counts = (
        daily.filter(date_text_within("date", date_range))
        .groupBy("date")
        .agg(F.count_distinct("id").alias("n"))
    )
    volumes = calendar(daily.sparkSession, date_range, "approach_day").join(
        dated(counts), "approach_day", "left"
    )
    volumes = materialize(
        volumes.select("approach_day", F.zeroifnull("n").alias("n_objects"))
    )

    years = F.datediff("approach_day", F.lit(date_range.first)) / DAYS_PER_YEAR
    features = [years, F.sin(years * math.tau), F.cos(years * math.tau)]
    training = _build_training_data(
        volumes.filter("n_objects > 0"), F.log("n_objects"), features
    )
    expected = F.lit(None).cast("double")
    if training.count() >= MIN_DAYS_TO_FIT:
        expected = F.exp(
            _linear_predictor(LinearRegression(solver="normal").fit(training), features)
        )
    return volumes.withColumns(
        {"expected_objects": expected, "looks_short": F.col("n_objects") < expected / 2}
    )


def _build_training_data(
    df: DataFrame, label: Column, features: Sequence[Column]
) -> DataFrame:
    return df.select(
        label.alias("label"), _to_feature_vector(features).alias("features")
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    weights = model.coefficients.toArray().tolist()
    return (
        sum(feature * weight for feature, weight in zip(features, weights))
        + model.intercept
    )


def _to_feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features))
