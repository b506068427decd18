"""Tests for ML models: holdout accuracy, target leakage, and behavior with little or no data."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, expr, when, year

from kerbline.analytics.traffic import daily_volumes
from kerbline.functions.geometry import EARTH_RADIUS_MILES
from kerbline.learning import frequency, outcomes, profiles, volumes
from kerbline.learning.poisson import fit_poisson
from kerbline.plans.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_crash,
    line,
    run_sql,
    make_segment,
    write_sources,
)

MILES_PER_DEGREE = EARTH_RADIUS_MILES * np.pi / 180


@pytest.fixture(scope="module")
def warehouse(spark, city):
    warehouse = Warehouse(spark, city)
    warehouse.compute_once("stg_street_segments", "matched_crashes")
    return warehouse


def overwrite_column_from_year(start_year, crashes, column, value):
    updated_column = when(year("crash_date") >= start_year, value).otherwise(
        col(column)
    )
    return crashes.withColumn(column, updated_column)


@pytest.mark.parametrize("data", ["city", "small_city", "awkward_town"])
def test_expected_crash_totals_match_observed_for_every_attribute_value(
    request, spark, data
):
    source_dir = request.getfixturevalue(data)
    segments = run_sql(source_dir, "FROM ${segment_harm} WHERE length_miles > 0")
    predictions = frequency.crash_frequency_model(spark, source_dir).toArrow()
    input_columns = ["segment_id", "length_miles", "crash_count"]
    assert_same_rows(predictions.select(input_columns), segments.select(input_columns))

    designs = (
        segments.to_pandas()
        .set_index("segment_id")[list(frequency.ROAD_DESIGN_COLUMNS)]
        .astype(str)
    )
    fitted = predictions.to_pandas().join(designs, "segment_id")
    for attribute in designs:
        totals = fitted.groupby(attribute)[["expected_count", "crash_count"]].sum()
        assert list(totals.expected_count) == pytest.approx(
            list(totals.crash_count), abs=0.05
        )
    rates = (
        fitted.eval("rate = expected_count / length_miles").groupby(list(designs)).rate
    )
    assert list(rates.min()) == pytest.approx(list(rates.max()))


def test_poisson_fit_handles_extreme_event_skew(spark):
    groups = spark.range(200).selectExpr(
        "array('a' || id % 7, 'b' || id % 5, 'c' || id % 3, 'same as a' || id % 7) AS terms",
        "exp(id % 11 - 8) AS exposure",
        "if(id = 0, 100000000, id % 4) AS events",
    )
    totals = (
        fit_poisson(groups)
        .withColumn("expected", expr("exposure * rate"))
        .withColumn("term", explode("terms"))
        .groupBy("term")
        .sum("expected", "events")
    )
    for _, expected, events in totals.collect():
        assert expected == pytest.approx(events, rel=1e-5, abs=0.05)


def test_poisson_fit_handles_high_cardinality_terms_with_skew(spark):
    groups = spark.range(12_000).selectExpr(
        "array('speed' || id % 5000, 'class' || id % 7, 'lane' || pmod(hash(id), 3)) AS terms",
        "0.1 + id % 11 / 10 AS exposure",
        "if(id = 0, 20000, pmod(hash(id, 1), 2 + id % 7)) AS events",
    )
    totals = (
        fit_poisson(groups)
        .selectExpr("exposure * rate AS expected", "events", "explode(terms) AS term")
        .groupBy("term")
        .sum("expected", "events")
        .collect()
    )
    assert len(totals) == 5010
    for _, expected, events in totals:
        assert expected == pytest.approx(events, rel=0.01, abs=0.5)


def test_suggest_factors_handles_high_cardinality_labels(spark):
    crashes = spark.range(100_600).selectExpr(
        "id AS collision_id",
        "date'2020-01-01' + int(id % 300) AS crash_date",
        "id % 24 || ':00' AS crash_time",
        "if(id < 300, 'ramp', 'street') AS roadway_type",
        "0 AS persons_injured",
        "0 AS persons_killed",
        "CASE WHEN id < 300 THEN 'Merging' WHEN id < 600 THEN 'Glare' ELSE hex(id) END AS factor_1",
    )
    prediction_counts = (
        outcomes.suggest_factors(crashes).groupBy("predicted_factor").count()
    )
    assert_same_rows(prediction_counts, [("Merging", 300), ("Glare", 100_300)])


def test_suggest_factors_generalizes_to_unseen_feature_combinations(spark):
    def encode_one_hot(index):
        return [i == index for i in range(5)]

    # Each of five features has its own top factor (60 rows vs. 40), but Glare and Ice occur with all five.
    rows = [
        (f"Leader {index}", 2020, *encode_one_hot(index)) for index in range(5)
    ] * 60
    for factor in ("Ice", "Glare"):
        rows += [
            (factor, 2020, *(not flag for flag in encode_one_hot(index)))
            for index in range(5)
        ] * 10
    rows += [
        (None, 2025, True, True, True, True, True),
        (None, 2025, True, True, True, True, None),
    ]
    features = ["winter", "weekend", "night", "ramp", "hurt"]
    crashes = spark.createDataFrame(rows, ["factor_1", "year", *features]).selectExpr(
        "monotonically_increasing_id() AS collision_id",
        "next_day(make_date(year, if(winter, 1, 7), 1), if(weekend, 'SAT', 'MON')) AS crash_date",
        "if(night, '3:00', '12:00') AS crash_time",
        "if(ramp, 'ramp', 'street') AS roadway_type",
        "int(hurt) AS persons_injured",
        "0 AS persons_killed",
        "factor_1",
    )
    predictions = outcomes.suggest_factors(crashes).where("reported_factor IS NULL")
    assert_same_rows(predictions.select("predicted_factor"), [("Glare",), ("Glare",)])


def test_forecast_beats_prior_year_baseline_without_leakage(warehouse):
    forecast_df = frequency.forecast_year(warehouse.crashes, warehouse.segments, 2025)
    forecast_pdf = forecast_df.toPandas()
    observed = forecast_pdf.crashes_2025

    def compute_deviance(predicted):
        return (
            2
            * (
                observed * np.log(observed.clip(1) / predicted) - observed + predicted
            ).sum()
        )

    assert (
        len(forecast_pdf) == warehouse.segments.count()
        and (forecast_pdf.forecast > 0).all()
    )
    assert compute_deviance(forecast_pdf.forecast) <= 0.75 * compute_deviance(
        forecast_pdf.crashes_2024 + 0.5
    )
    assert forecast_pdf.forecast.sum() == pytest.approx(observed.sum(), rel=0.15)
    prior_crashes = warehouse.crashes.where("year(crash_date) < 2025")
    masked_forecast_df = frequency.forecast_year(
        prior_crashes, warehouse.segments, 2025
    )
    assert_same_rows(
        masked_forecast_df.drop("crashes_2025"), forecast_df.drop("crashes_2025")
    )


def test_injury_risk_ranks_holdout_crashes_without_leakage(warehouse):
    def score_crashes(crashes):
        return (
            outcomes.score_injury_risk(crashes).toPandas().sort_values("collision_id")
        )

    scores = score_crashes(warehouse.crashes)
    assert len(scores) == warehouse.crashes.where("year(crash_date) >= 2024").count()
    assert scores.probability.between(0, 1).all()
    labelled = scores.dropna()
    is_harmful = labelled.is_harmful.astype(bool)
    mean_rank = labelled.probability.rank()[is_harmful].mean()
    roc_auc = (mean_rank - (is_harmful.sum() + 1) / 2) / (~is_harmful).sum()
    assert roc_auc >= 0.66
    assert labelled.probability.mean() == pytest.approx(is_harmful.mean(), abs=0.03)
    masked_scores = score_crashes(
        overwrite_column_from_year(2024, warehouse.crashes, "persons_injured", 9)
    )
    assert list(masked_scores.probability) == pytest.approx(list(scores.probability))


def test_suggest_factors_beats_majority_class_baseline_without_leakage(warehouse):
    predictions_df = outcomes.suggest_factors(warehouse.crashes)
    years_df = warehouse.crashes.selectExpr("collision_id", "year(crash_date) AS year")
    joined_pdf = predictions_df.join(years_df, "collision_id", "right").toPandas()
    train = joined_pdf.dropna().query("year < 2024")
    holdout = joined_pdf.dropna().query("year >= 2024")
    assert joined_pdf.predicted_factor.isin(train.reported_factor).all()
    baseline_accuracy = (
        holdout.reported_factor == train.reported_factor.mode()[0]
    ).mean()
    assert (
        holdout.reported_factor == holdout.predicted_factor
    ).mean() >= baseline_accuracy + 0.05
    masked_predictions_df = outcomes.suggest_factors(
        overwrite_column_from_year(2024, warehouse.crashes, "factor_1", "Fog")
    )
    assert_same_rows(
        masked_predictions_df.drop("reported_factor"),
        predictions_df.drop("reported_factor"),
    )


def test_volume_estimates_are_leave_one_out_for_counted_segments(warehouse):
    def get_estimates(counts):
        estimates_df = volumes.estimate_volumes(warehouse.segments, counts)
        return estimates_df.toPandas().set_index("segment_id")

    counts = daily_volumes(warehouse.table("traffic_counts"))
    estimates = get_estimates(counts)
    assert (
        len(estimates) == warehouse.segments.count()
        and (estimates.estimated_volume > 0).all()
    )
    log_volumes = np.log(estimates.dropna())
    rmse = np.sqrt(
        ((log_volumes.estimated_volume - log_volumes.counted_volume) ** 2).mean()
    )
    assert rmse <= 0.6 * log_volumes.counted_volume.std()

    segment_id = log_volumes.index.min()
    leave_one_out = get_estimates(counts.where(f"segment_id <> {segment_id}"))
    assert leave_one_out.estimated_volume[segment_id] == pytest.approx(
        estimates.estimated_volume[segment_id]
    )
    single_count_estimates = get_estimates(
        counts.where(f"segment_id = {segment_id}")
    ).estimated_volume
    assert pd.isna(single_count_estimates[segment_id]) and np.allclose(
        single_count_estimates.drop(segment_id), estimates.counted_volume[segment_id]
    )


def test_rates_per_vehicle_mile_use_counts_and_fall_back_to_estimates(spark, tmp_path):
    base_reading = {"request_id": 1, "physicalid": 1, "direction": "NB", "volume": 1000}
    source_dir = write_sources(
        tmp_path,
        street_segments=[
            make_segment(1, line((0, 0), (1, 0))),
            make_segment(2, line((2, 0), (3, 0)), bike_lane=1),
            make_segment(3, None),
        ],
        collisions=[
            make_crash(1, 0.5, 0.0, 2),
            make_crash(2, 2.5, 0.0, crash_date="07/13/2019"),
        ],
        traffic_counts=[
            base_reading | {"counted_at": datetime(2019, 1, 1, h)} for h in range(24)
        ],
    )
    exposure = 24_000 * 10 * MILES_PER_DEGREE / 1e6
    assert_same_rows(
        volumes.network_exposure_rates(spark, source_dir).where(
            "attribute_name = 'bike_lane'"
        ),
        [
            ("bike_lane", "none", exposure, 1, 2, 1 / exposure, 2 / exposure, 1.0),
            ("bike_lane", "protected", exposure, 1, 0, 1 / exposure, 0.0, 0.0),
        ],
    )


def test_profile_clusters_are_compact_and_report_distance_to_centroid(warehouse):
    profiles_df = profiles.factor_profiles(warehouse.crashes)
    clustered = (
        profiles.cluster_profiles(profiles_df)
        .join(profiles_df, "segment_id")
        .toPandas()
    )
    points = np.stack(clustered.profile)
    centroids = np.stack(
        [
            points[clustered.cluster_number == cluster].mean(axis=0)
            for cluster in range(5)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), clustered.cluster_number]
    assert points.shape[1] == 10 and list(
        clustered.distance_to_center
    ) == pytest.approx(list(assigned_distances))
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.97
    assert (assigned_distances**2).sum() <= 0.6 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (frequency.crash_frequency_model, [(1, MILES_PER_DEGREE, 10, 10.0)]),
        (frequency.forecast_segment_crashes, [(1, 1, 0, 1.5)]),
        (outcomes.injury_risk_model, [(9, False, 0.0)]),
        (
            outcomes.predict_missing_factor,
            [(n, "Speeding", "Speeding") for n in range(10)],
        ),
        (volumes.estimate_traffic_volume, [(1, None, None)]),
        (profiles.segment_factor_profiles, [(1, 10, 0, 0.0)]),
    ],
)
def test_models_handle_empty_and_zero_variance_input(
    spark, empty_town, tmp_path, job, expected
):
    assert job(spark, empty_town).isEmpty()
    crashes = [make_crash(crash_id, 0.5, 0.0) for crash_id in range(9)]
    single_street_dir = write_sources(
        tmp_path,
        street_segments=[make_segment(1, line((0, 0), (1, 0)))],
        collisions=[*crashes, make_crash(9, 0.5, 0.0, crash_date="1/1/2024")],
    )
    assert_same_rows(job(spark, single_street_dir), expected)
