"""Evaluate the models on holdout claims and check for label leakage."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from rowtide.analytics import anomalies, models
from rowtide.analytics.forecast import forecast_intake
from rowtide.plans import models as model_jobs
from rowtide.plans.inputs import read_table
from rowtide.plans.integrity import billing_anomaly_scores
from tests.builders import change, create_df, log, collect_sorted, write_tables

CUTOFF = model_jobs.TRAINING_CUTOFF
HOLDOUT_FILTER = f"created_at >= TIMESTAMP_NTZ'{CUTOFF}'"


@pytest.fixture(scope="module")
def claims(spark, sample_dir):
    return read_table(spark, sample_dir, "claims")


@pytest.fixture(scope="module")
def providers(spark, sample_dir):
    return read_table(spark, sample_dir, "providers")


def alter_holdout_labels(claims_df):
    overrides = {
        "claim_status": "'APPROVED'",
        "paid_amount": "1",
        "allowed_amount": "1",
        "updated_at": "NULL",
    }
    return claims_df.withColumns(
        {
            name: expr(f"IF({HOLDOUT_FILTER}, {value}, {name})")
            for name, value in overrides.items()
        }
    )


def test_denial_risk_auc_and_calibration_on_holdout(claims, providers):
    scores = (
        models.predict_denial_risk(claims, providers, CUTOFF)
        .toPandas()
        .set_index("claim_id")
        .sort_index()
    )
    assert len(scores) == claims.where(HOLDOUT_FILTER).count()
    denied_scores, approved_scores = (
        scores.denial_probability[scores.denied.eq(label)].to_numpy()
        for label in (True, False)
    )
    assert (denied_scores[:, None] > approved_scores).mean() >= 0.70
    labelled_scores = np.concatenate([denied_scores, approved_scores])
    assert labelled_scores.mean() == pytest.approx(
        len(denied_scores) / len(labelled_scores), abs=0.06
    )

    masked_scores = collect_sorted(
        models.predict_denial_risk(alter_holdout_labels(claims), providers, CUTOFF),
        "claim_id",
        "denial_probability",
    )
    assert dict(masked_scores) == pytest.approx(
        scores.denial_probability.to_dict(), abs=1e-6
    )


def test_payment_model_beats_median_ratio_baseline_on_holdout(claims, providers):
    predictions_df = models.predict_payments(claims, providers, CUTOFF)
    training_df = claims.where(
        f"NOT {HOLDOUT_FILTER} AND claim_status = 'APPROVED' AND billed_amount > 0"
    )
    [(median_paid_ratio,)] = collect_sorted(
        training_df, "median(paid_amount / billed_amount)"
    )
    error_exprs = [
        "median(abs(actual_paid - predicted_paid))",
        f"median(abs(actual_paid - billed_amount * {median_paid_ratio}))",
    ]
    [(model_error, baseline_error)] = collect_sorted(predictions_df, *error_exprs)
    assert model_error <= 0.6 * baseline_error

    masked_predictions_df = models.predict_payments(
        alter_holdout_labels(claims), providers, CUTOFF
    )
    columns = ["claim_id", "predicted_paid"]
    assert dict(collect_sorted(masked_predictions_df, *columns)) == pytest.approx(
        dict(collect_sorted(predictions_df, *columns))
    )


def test_predicts_near_zero_payment_for_plan_that_never_pays(spark):
    approved_claim = {"claim_status": "APPROVED", "billed_amount": Decimal(100)}
    rows = [
        approved_claim
        | {
            "claim_id": f"{plan}{i}",
            "plan_id": plan,
            "paid_amount": Decimal(paid),
            "created_at": created_at,
        }
        for plan, paid in (("none", 0), ("full", 70))
        for i, created_at in enumerate([CUTOFF - timedelta(1)] * 400 + [CUTOFF])
    ]
    predictions_df = models.predict_payments(
        create_df(spark, "claims", rows), create_df(spark, "providers"), CUTOFF
    )
    predictions_by_claim = dict(
        collect_sorted(predictions_df, "claim_id", "predicted_paid")
    )
    assert predictions_by_claim == pytest.approx({"none400": 0, "full400": 70}, abs=2)


def test_forecast_beats_trailing_mean_baseline(claims):
    start_date = date(2025, 1, 13)
    forecast_df = forecast_intake(claims, start_date, 28)
    history_df = claims.where(f"date(created_at) < '{start_date}'")
    trailing_mean = (
        history_df.where(f"datediff('{start_date}', date(created_at)) <= 28").count()
        / 28
    )
    daily_totals = (
        forecast_df.toPandas()
        .groupby("forecast_date")[["actual_claims", "forecast_claims"]]
        .sum()
    )
    actual = daily_totals.actual_claims
    assert (
        actual.sum()
        == claims.where(
            f"datediff(date(created_at), '{start_date}') BETWEEN 0 AND 27"
        ).count()
    )
    assert (actual - daily_totals.forecast_claims).abs().sum() <= 0.8 * (
        actual - trailing_mean
    ).abs().sum()

    columns = ["plan_id", "forecast_date", "round(forecast_claims, 9)"]
    assert collect_sorted(
        forecast_intake(history_df, start_date, 28), *columns
    ) == collect_sorted(forecast_df, *columns)


def test_peer_groups_form_compact_clusters(spark, sample_dir):
    peers = model_jobs.provider_peer_groups(spark, sample_dir).toPandas()
    features = np.column_stack(
        [np.log(peers.total_claims), peers.mean_log_billed, peers.denied_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(peers.peer_group) == set(range(5))
    centroids = np.array(
        [features[peers.peer_group == group].mean(axis=0) for group in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == peers.peer_group).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(peers)), peers.peer_group].sum()
        <= 0.6 * (features**2).sum()
    )


def test_injected_billing_anomalies_rank_highest(spark):
    """Among 40 similar providers, detect three outliers: overcharging, billing a rare code, and frequent claim edits."""
    rng = random.Random(4)
    conformed_rows, changes = [], []
    for provider_idx in range(40):
        for claim_idx in range(400 if provider_idx == 3 else 25):
            claim = {
                "claim_id": f"C{provider_idx}-{claim_idx}",
                "provider_npi": f"P{provider_idx}",
            }
            code = (
                "rare"
                if provider_idx == 1 and claim_idx % 2
                else rng.choice(["visit", "scan"])
            )
            price = (
                {"visit": 100, "scan": 900, "rare": 300}[code]
                * rng.lognormvariate(0, 0.2)
                * (1 + (provider_idx == 0))
            )
            conformed_rows.append(
                claim
                | {
                    "procedure_code": code,
                    "billed_amount": Decimal(int(price)),
                    "_deleted": False,
                }
            )
            changes += [change("c", 0, **claim)] + [change("u", 1, **claim)] * (
                6 if provider_idx == 2 else rng.randrange(2)
            )
    scores_df = anomalies.score_billing_anomalies(
        create_df(spark, "conformed_claims", conformed_rows),
        create_df(
            spark,
            "providers",
            [{"provider_npi": f"P{provider_idx}"} for provider_idx in range(40)],
        ),
        create_df(spark, "topic_records", log(*changes)),
    )
    assert collect_sorted(scores_df, "anomaly_rank") == [
        (rank,) for rank in range(1, 41)
    ]
    assert collect_sorted(
        scores_df.where("anomaly_rank <= 3"), "provider_npi", "main_signal"
    ) == [
        ("P0", "price"),
        ("P1", "code_mix"),
        ("P2", "edits"),
    ]


SCORE_COLUMNS = {
    model_jobs.denial_risk_model: "denial_probability",
    model_jobs.paid_amount_model: "predicted_paid",
    model_jobs.claim_volume_forecast: "forecast_claims",
    model_jobs.provider_peer_groups: "peer_group",
    billing_anomaly_scores: "anomaly_score",
}


@pytest.mark.parametrize("job", SCORE_COLUMNS)
def test_edge_case_rows_get_finite_scores(spark, awkward_dir, job):
    scores = [
        score
        for (score,) in collect_sorted(job(spark, awkward_dir), SCORE_COLUMNS[job])
    ]
    assert scores and all(math.isfinite(score) and score >= 0 for score in scores)


def test_claims_are_scored_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        claims=[{"claim_id": "C1", "created_at": CUTOFF, "billed_amount": Decimal(8)}],
    )
    assert collect_sorted(model_jobs.denial_risk_model(spark, data_dir)) == [
        ("C1", None, 0.5)
    ]
    assert collect_sorted(
        model_jobs.paid_amount_model(spark, data_dir), "predicted_paid"
    ) == [(8.0,)]
    assert model_jobs.claim_volume_forecast(spark, data_dir, date(2020, 1, 1)).isEmpty()
    assert model_jobs.provider_peer_groups(spark, data_dir).isEmpty()
