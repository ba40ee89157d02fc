"""Test that models beat simple baselines on held-out claims and have no target leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence, when

from claimstar.models import claim_models
from claimstar.models.anomalies import (
    billing_anomaly_scores,
    run_billing_anomaly_scores,
)
from claimstar.models.forecast import claim_volume_forecast, run_claim_volume_forecast
from claimstar.models.peer_groups import hospital_peer_groups, run_hospital_peer_groups
from claimstar.models.training import evaluate_predictions, save_model, load_model
from claimstar.operators.frames import create_local_dataframe
from claimstar.runtime.scratch import scratch_scope
from claimstar.schemas import DATE, LONG, columns
from claimstar.sources.feeds import read_feeds
from tests.support import make_feeds, collect_sorted_rows, connect_duckdb

LATEST_CLAIMS_SQL = """(FROM claims WHERE claim_id IS NOT NULL
    QUALIFY feed_pos = max(feed_pos) OVER (PARTITION BY claim_id))"""

# Maps each model to the columns it must not read from a scored claim, as they would leak the target.
MODELS = {
    claim_models.readmission_risk: ["readmission_flag"],
    claim_models.predicted_payments: [
        "avg_payment",
        "covered_charges",
        "compared_to_national",
    ],
    claim_models.predicted_stays: [
        "length_of_stay",
        "discharge_date",
        "avg_payment",
        "covered_charges",
        "readmission_flag",
    ],
}


def get_predictions_with_baseline(data_dir, scored_df, target_expr, group_expr):
    """Return actuals, predictions and a baseline: the training mean of each claim's ``group_expr`` group."""
    comparison = connect_duckdb(
        data_dir, scored=scored_df.toDF("claim_id", "actual", "predicted")
    ).sql(
        f"""WITH rows AS (SELECT *, {target_expr} AS target, {group_expr} AS level FROM {LATEST_CLAIMS_SQL}),
        training AS (FROM rows WHERE year(admit_date) < 2024)
        SELECT actual, predicted, coalesce(mean, (SELECT avg(target) FROM training)), target
        FROM scored JOIN rows USING (claim_id)
        LEFT JOIN (SELECT level, avg(target) AS mean FROM training GROUP BY ALL) USING (level)
        WHERE actual IS NOT NULL OR target IS NOT NULL"""
    )
    actual, predicted, baseline, expected = np.array(
        comparison.fetchall(), dtype=float
    ).T
    assert len(actual) >= 3000
    assert (actual == expected).all()
    return actual, predicted, baseline


def area_under_curve(labels, scores):
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    doubled_ranks = negatives.searchsorted(positives, "left") + negatives.searchsorted(
        positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def test_readmission_risk_is_calibrated_and_beats_diagnosis_baseline_auc(
    spark, medium_dir
):
    scored_df = claim_models.run_readmission_risk_model(spark, medium_dir)
    target_expr = "if(readmission_flag IN (0, 1), readmission_flag, NULL)"
    label, risk, baseline = get_predictions_with_baseline(
        medium_dir, scored_df, target_expr, "diagnosis_code"
    )
    assert risk.mean() == pytest.approx(label.mean(), abs=0.03)
    assert area_under_curve(label, risk) >= area_under_curve(label, baseline) + 0.02


def test_payment_model_beats_payer_mean_baseline(spark, medium_dir):
    scored_df = claim_models.run_payment_model(spark, medium_dir)
    target_expr = "if(avg_payment > 0, avg_payment, NULL)"
    actual, predicted, baseline = get_predictions_with_baseline(
        medium_dir, scored_df, target_expr, "payer_type"
    )
    assert abs(actual - predicted).mean() <= 0.8 * abs(actual - baseline).mean()


def test_stay_length_model_beats_global_mean_baseline(spark, medium_dir):
    scored_df = claim_models.run_stay_length_model(spark, medium_dir)
    target_expr = "if(length_of_stay >= 0, length_of_stay, NULL)"
    actual, predicted, baseline = get_predictions_with_baseline(
        medium_dir, scored_df, target_expr, "1"
    )
    assert abs(actual - predicted).mean() <= 0.9 * abs(actual - baseline).mean()


@pytest.mark.parametrize("model", MODELS)
def test_every_holdout_claim_is_scored_without_target_leakage(
    spark, awkward_dir, model
):
    feeds = read_feeds(spark, awkward_dir)
    scores = {claim: score for claim, _, score in model(feeds).collect()}
    holdout_claims = connect_duckdb(awkward_dir).sql(
        f"FROM {LATEST_CLAIMS_SQL} WHERE year(admit_date) >= 2024"
    )
    assert sorted(scores) == sorted(holdout_claims.df()["claim_id"])
    assert all(0 <= score < float("inf") for score in scores.values())

    masked_cols = {
        name: when(F.year("admit_date") < 2024, col(name)) for name in MODELS[model]
    }
    masked_scores_df = model(
        feeds.replacing(claims=feeds.claims.withColumns(masked_cols))
    )
    assert {
        claim: score for claim, _, score in masked_scores_df.collect()
    } == pytest.approx(scores)


@pytest.mark.parametrize(
    "earlier", [[], [{"claim_id": "C0", "admit_date": date(2023, 1, 1)}]]
)
def test_readmission_risk_is_zero_without_positive_training_labels(spark, earlier):
    feeds = make_feeds(spark, claims=[*earlier, {"readmission_flag": 9}])
    assert collect_sorted_rows(claim_models.readmission_risk(feeds)) == [
        ("C1", None, 0.0)
    ]


def test_model_predictions_are_unchanged_after_save_and_load(
    spark, warehouse, awkward_dir
):
    feeds = read_feeds(spark, awkward_dir)
    with pytest.raises(LookupError, match="payment"):
        load_model(warehouse, claim_models.PAYMENT)
    with scratch_scope():
        model, backtest_df = claim_models.backtest(claim_models.PAYMENT, feeds, 2024)
        expected = dict(
            collect_sorted_rows(backtest_df, "claim_id", "predicted_payment")
        )
        save_model(warehouse, model)

    scored_df = claim_models.score_claims(
        load_model(warehouse, claim_models.PAYMENT), feeds
    )
    predictions = dict(collect_sorted_rows(scored_df, "claim_id", "predicted_payment"))
    assert len(predictions) == len(
        connect_duckdb(awkward_dir).sql(f"FROM {LATEST_CLAIMS_SQL}").fetchall()
    )
    assert all(0 < payment < float("inf") for payment in predictions.values())
    assert {claim: predictions[claim] for claim in expected} == pytest.approx(expected)


def test_evaluate_predictions_ignores_null_labels(spark):
    scored_df = spark.sql("VALUES ('C1', 1D, 2D), ('C2', 5D, 5D), ('C3', NULL, 9D)")
    assert collect_sorted_rows(evaluate_predictions(scored_df)) == [
        (2, 3.0, 3.5, 0.5, 0.875)
    ]


def test_forecast_beats_mean_and_seasonal_naive_baselines(spark, large_dir):
    conn = connect_duckdb(
        large_dir, forecast=run_claim_volume_forecast(spark, large_dir)
    )
    mismatched_actuals, forecast_error, mean_baseline_error, seasonal_naive_error = (
        conn.sql("""WITH states AS (
            SELECT provider_id, last(state ORDER BY feed_pos) AS state FROM hospitals GROUP BY ALL
        ), compared AS (
            SELECT state, admit_month, actual_claims, forecast_claims,
                count_if(date_trunc('month', admit_date) = admit_month) AS actual,
                count_if(year(admit_date) IN (2022, 2023)) / 24 AS flat,
                count_if(year(admit_date) = 2023 AND month(admit_date) = month(admit_month))
                    AS repeated
            FROM forecast JOIN states USING (state) JOIN claims USING (provider_id)
            GROUP BY ALL
        )
        SELECT count_if(actual <> actual_claims), sum(abs(actual - forecast_claims)),
            sum(abs(actual - flat)), sum(abs(actual - repeated))
        FROM compared""").fetchall()[0]
    )
    assert mismatched_actuals == 0
    assert forecast_error < min(mean_baseline_error, seasonal_naive_error)


def test_forecast_covers_states_with_any_history_without_lookahead(spark):
    admissions = [
        (1, date(2019, 5, 5)),
        (1, date(2024, 2, 2)),
        (2, date(2024, 2, 2)),
        (1, None),
    ]
    feeds = make_feeds(
        spark,
        claims=[
            {"provider_id": provider, "admit_date": day} for provider, day in admissions
        ],
        hospitals=[{}, {"provider_id": 2, "state": "BB"}],
    )
    result_rows = collect_sorted_rows(claim_volume_forecast(feeds))
    expected = [("AA", date(2024, month, 1), int(month == 2)) for month in range(1, 13)]
    assert [row[:3] for row in result_rows] == expected
    assert [month.month for _, month, _, forecast in result_rows if forecast > 0] == [5]


@pytest.mark.parametrize("growths", [(1.1, 0.9), (0.6, 0.6), (1.49, 1.49), (1.6, 1.6)])
def test_forecast_tracks_per_state_trend_even_when_steep(spark, growths):
    volumes = [
        (provider, date(2022 + year, month, 1), round(1000 * growth**year))
        for provider, growth in enumerate(growths)
        for year in range(3)
        for month in range(1, 13)
    ]
    monthly_df = create_local_dataframe(
        spark, volumes, columns(provider_id=LONG, admit_date=DATE, claims=LONG)
    )
    feeds = make_feeds(
        spark, hospitals=[{"provider_id": n, "state": f"S{n}"} for n in range(2)]
    )
    claims_df = monthly_df.withColumn("claim", explode(sequence(lit(1), "claims")))
    result_rows = claim_volume_forecast(feeds.replacing(claims=claims_df)).collect()

    forecast_error = sum(
        abs(row.actual_claims - row.forecast_claims) for row in result_rows
    )
    mean_baseline_error = sum(
        12_000 * abs(growth**2 - (1 + growth) / 2) for growth in growths
    )
    seasonal_naive_error = sum(12_000 * abs(growth**2 - growth) for growth in growths)
    assert (
        len(result_rows) == 24
        and forecast_error < min(mean_baseline_error, seasonal_naive_error) / 3
    )


def test_peer_groups_handle_high_cardinality_categories(spark):
    diagnoses = [
        {"diagnosis_code": f"D{n}", "category": f"K{n}"} for n in range(10_500)
    ]
    claims = [
        {"provider_id": n % 4, "diagnosis_code": f"D{n % 2 * 10_499}"}
        for n in range(80)
    ]
    peer_groups_df = hospital_peer_groups(
        make_feeds(spark, claims=claims, diagnoses=diagnoses)
    )
    assert collect_sorted_rows(peer_groups_df) == [
        (n, 20, 1 + n % 2, 0.0) for n in range(4)
    ]


def test_peer_groups_converge_around_centroids(spark, large_dir):
    peer_groups_pdf = (
        run_hospital_peer_groups(spark, large_dir).toPandas().sort_values("provider_id")
    )
    counts = connect_duckdb(large_dir).sql(
        """SELECT provider_id, category, count(*) AS n
        FROM claims JOIN (
            SELECT diagnosis_code, last(category ORDER BY feed_pos) AS category
            FROM diagnoses GROUP BY ALL
        ) USING (diagnosis_code)
        WHERE provider_id IS NOT NULL AND category IS NOT NULL
        GROUP BY 1, 2 QUALIFY sum(n) OVER (PARTITION BY provider_id) >= 20"""
    )
    counts_pdf = (
        counts.df().pivot(index="provider_id", columns="category", values="n").fillna(0)
    )
    assert (
        dict(zip(peer_groups_pdf["provider_id"], peer_groups_pdf["total_claims"]))
        == counts_pdf.sum(axis=1).to_dict()
    )
    assert peer_groups_pdf["peer_group"].unique().tolist() == list(range(1, 9))

    profiles = counts_pdf.div(counts_pdf.sum(axis=1), axis=0).to_numpy()
    assignments = peer_groups_pdf["peer_group"].to_numpy() - 1
    centroids = np.array(
        [profiles[assignments == group].mean(axis=0) for group in range(8)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(assignments)), assignments], peer_groups_pdf["distance"]
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98


@pytest.mark.parametrize("mixes", [1, 3, 8])
def test_distinct_case_mixes_get_separate_peer_groups_up_to_group_limit(spark, mixes):
    injury_counts = [0] * 40 + list(range(mixes))
    feeds = make_feeds(
        spark,
        claims=[
            {
                "provider_id": provider,
                "diagnosis_code": "B01" if n < injury_count else "A01",
            }
            for provider, injury_count in enumerate(injury_counts)
            for n in range(20)
        ]
        + [{"provider_id": None}, {"diagnosis_code": None}, {"diagnosis_code": "C01"}]
        * 20,
        diagnoses=[
            {"category": "Injury"},
            {},
            {"diagnosis_code": "B01", "category": "Injury"},
            {"diagnosis_code": "C01", "category": None},
        ],
    )
    result_rows = collect_sorted_rows(
        hospital_peer_groups(feeds), "provider_id", "peer_group"
    )
    assert result_rows == [
        (provider, injury_count + 1)
        for provider, injury_count in enumerate(injury_counts)
    ]


def test_hospitals_with_injected_billing_anomalies_are_flagged(spark, medium_dir):
    feeds = read_feeds(spark, medium_dir)
    inliers_df = billing_anomaly_scores(feeds).where(
        "total_claims > 60 AND anomaly_score < 2.5"
    )
    high_charge_id, long_stay_id, single_payer_id = [
        row[0] for row in collect_sorted_rows(inliers_df, "provider_id")[:3]
    ]
    # These anomalies are synthetic and do not reflect real misconduct by the three hospitals.
    altered_df = feeds.claims.withColumns(
        {
            "covered_charges": expr(
                f"covered_charges * IF(provider_id = {high_charge_id}, 3, 1)"
            ),
            "length_of_stay": expr(
                f"length_of_stay * IF(provider_id = {long_stay_id}, 3, 1)"
            ),
            "payer_type": expr(
                f"IF(provider_id = {single_payer_id}, 'Self-Pay', payer_type)"
            ),
        }
    )
    scores = billing_anomaly_scores(feeds.replacing(claims=altered_df)).collect()
    flagged = {row.provider_id: row.main_signal for row in scores if row.needs_review}
    assert flagged.keys() >= {high_charge_id, long_stay_id, single_payer_id}
    assert flagged[long_stay_id] == "stay_level"
    assert len(flagged) < 0.1 * len(scores)


def test_every_billing_hospital_gets_a_finite_score(spark, awkward_dir):
    scores = collect_sorted_rows(
        run_billing_anomaly_scores(spark, awkward_dir), "provider_id", "anomaly_score"
    )
    conn = connect_duckdb(awkward_dir)
    billing_providers = conn.sql(
        f"SELECT list_distinct(list(provider_id)) FROM {LATEST_CLAIMS_SQL}"
    )
    assert [provider for provider, _ in scores] == sorted(
        billing_providers.fetchall()[0][0]
    )
    assert all(0 <= score < float("inf") for _, score in scores)
