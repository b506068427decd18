"""Estimate daily traffic volume for every segment from the few that have traffic counts.

Log volume is fitted by ridge regression on road design and borough, plus a per-street effect.
Centring absorbs the street effects, so the linear system has one row per entry of
``_FEATURE_EXPRESSIONS`` regardless of the number of streets. Segments with counts get an exact
leave-one-out estimate, computed with the closed-form identity for linear smoothers.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, posexplode, when

from kerbline.analytics.design import ALL_ATTRIBUTES
from kerbline.analytics.traffic import daily_volumes, exposure
from kerbline.functions.names import street_key
from kerbline.models.codes import BOROUGHS, DRIVEABLE_TYPES
from kerbline.models.reports import ATTRIBUTE_COLUMNS, unpivot_attributes
from kerbline.operators.lineage import materialize
from kerbline.operators.skew import salted_join
from kerbline.plans.warehouse import Warehouse

# L2 penalty on all effects but the intercept, equivalent to this many extra zero-effect segments.
RIDGE_PENALTY = 1.0

# The intercept comes first. Lanes and speed are clamped to guard against data entry errors.
_FEATURE_EXPRESSIONS = (
    "1",
    *(f"roadway_type = '{name}'" for name in DRIVEABLE_TYPES),
    *(f"borough = '{name}'" for name in BOROUGHS.values()),
    "ln(least(greatest(number_of_travel_lanes, 1), 12))",
    "number_of_travel_lanes IS NULL",
    "least(greatest(nvl(speed_limit, 25), 5), 85) / 10",
    "speed_limit IS NULL",
    "one_way",
    "bike_lane IS NOT NULL",
    "contains(bike_lane, 'protected')",
)
_FEATURE_COLUMNS = [f"x{index}" for index in range(len(_FEATURE_EXPRESSIONS))]


def _centre_features(segments: DataFrame) -> DataFrame:
    """Centre features on regularized street means; add the street's mean ``y`` and its weight."""
    weight_sql = f"1 / (count(*) + {RIDGE_PENALTY}D)"
    street_means = (
        segments.filter("y IS NOT NULL")
        .groupBy("street")
        .agg(
            expr(f"{weight_sql} AS weight"),
            *[
                expr(f"sum({name}) * {weight_sql} AS mean_{name}")
                for name in (*_FEATURE_COLUMNS, "y")
            ],
        )
    )
    return salted_join(
        segments, street_means, ["street"], ["segment_id"], "left"
    ).selectExpr(
        "segment_id",
        "counted_volume",
        "y",
        f"array({', '.join(_FEATURE_COLUMNS)}) AS inputs",
        "nvl(weight, 0) AS street_weight",
        "nvl(mean_y, 0) AS street_y",
        *[f"{name} - nvl(mean_{name}, 0) AS {name}" for name in _FEATURE_COLUMNS],
    )


def _normal_equations(centred: DataFrame) -> np.ndarray:
    """Build the unpenalized augmented matrix: one row per feature, right-hand side column last."""
    sums = [
        expr(f"sum(col * ({name}))") for name in (*_FEATURE_COLUMNS, "y - street_y")
    ]
    grouped = (
        centred.filter("y IS NOT NULL").select("*", posexplode("inputs")).groupBy("pos")
    )
    return np.array(sorted(grouped.agg(*sums).collect()))[:, 1:]


def _linear_predictor_sql(weights: Sequence[float]) -> str:
    return " + ".join(
        f"{float(w)!r}D * {name}"
        for w, name in zip(weights, _FEATURE_COLUMNS, strict=True)
    )


def estimate_volumes(segments: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return each segment's ``counted_volume``, if any, and an estimate from the other segments."""
    features = materialize(
        segments.join(volumes.filter("daily_volume > 0"), "segment_id", "left")
        .withColumn("street", street_key(col("full_street_name")))
        .selectExpr(
            "segment_id",
            "street",
            "daily_volume AS counted_volume",
            "ln(daily_volume) AS y",
            *[
                f"nvl(double({sql}), 0) AS {name}"
                for sql, name in zip(
                    _FEATURE_EXPRESSIONS, _FEATURE_COLUMNS, strict=True
                )
            ],
        )
    )
    num_observed = features.filter("y IS NOT NULL").count()
    if not num_observed:
        return features.selectExpr(
            "segment_id", "counted_volume", "double(NULL) AS estimated_volume"
        )
    centred = materialize(_centre_features(features))
    equations = _normal_equations(centred)
    matrix = equations[:, :-1] + np.diag(
        [0, *[RIDGE_PENALTY] * (len(_FEATURE_COLUMNS) - 1)]
    )
    fitted_sql = (
        f"street_y + {_linear_predictor_sql(np.linalg.solve(matrix, equations[:, -1]))}"
    )
    whitening = np.linalg.inv(np.linalg.cholesky(matrix))
    leverage_sql = " + ".join(
        [
            "street_weight",
            *(f"pow({_linear_predictor_sql(row)}, 2)" for row in whitening),
        ]
    )
    leave_one_out_sql = (
        f"y - (y - fitted) / (1 - ({leverage_sql}))" if num_observed > 1 else "NULL"
    )
    return centred.withColumn("fitted", expr(fitted_sql)).selectExpr(
        "segment_id",
        "counted_volume",
        f"exp(if(y IS NULL, fitted, {leave_one_out_sql})) AS estimated_volume",
    )


def estimate_traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily traffic volume for all segments from those with traffic counts.

    Each estimate excludes the segment's own count, so comparing them gives the out-of-sample error.
    """
    warehouse = Warehouse(spark, data_dir)
    return estimate_volumes(
        warehouse.segments, daily_volumes(warehouse.table("traffic_counts"))
    )


def rates_per_vehicle_mile(
    matched_crashes: DataFrame, segments: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Compute crash and severity rates per million vehicle-miles for each design attribute value.

    Only dated crashes are included, and exposure covers the whole crash period. ``counted_share``
    is the fraction of that exposure based on traffic counts rather than estimates.
    """
    volumes = estimates.withColumn(
        "daily_volume", coalesce("counted_volume", "estimated_volume")
    )
    million_vmt = expr("million_vehicles * miles")
    return (
        unpivot_attributes(
            exposure(matched_crashes, segments, volumes).filter("miles > 0"),
            ALL_ATTRIBUTES,
        )
        .fillna({"attribute_value": "none"})
        .groupBy(*ATTRIBUTE_COLUMNS)
        .agg(
            F.sum(million_vmt).alias("million_vehicle_miles"),
            F.sum(when(isnotnull("counted_volume"), million_vmt).otherwise(0)).alias(
                "counted"
            ),
            F.sum("crash_count").alias("crash_count"),
            F.sum("total_severity").alias("total_severity"),
        )
        .selectExpr(
            "* EXCEPT (counted)",
            "crash_count / million_vehicle_miles AS crashes_per_million_vehicle_miles",
            "total_severity / million_vehicle_miles AS severity_per_million_vehicle_miles",
            "counted / million_vehicle_miles AS counted_share",
        )
    )


def network_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare road designs by crashes per vehicle-mile, with estimates where counts are missing."""
    warehouse = Warehouse(spark, data_dir)
    estimates = estimate_traffic_volume(spark, data_dir)
    return rates_per_vehicle_mile(warehouse.crashes, warehouse.segments, estimates)
