"""Entry points for the actuarial models."""

import json
from datetime import date
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.plans.claims import models
from opsflow.plans.risk import anomalies, cover, forecast, rejection
from opsflow.sources import files
from opsflow.sources.scratch import materialize, resolve_output_dir
from opsflow.sources.tables import read_table, read_tables, replace_table


def claim_rejection_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = date(2026, 4, 1),
) -> DataFrame:
    """Train on claims before ``score_from`` and predict rejection probability from that date on.

    ``rejection_model.json`` records the saved model's path and its metrics on the holdout claims.
    """
    output_root = resolve_output_dir(spark, output_dir)
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    claim_features = rejection.build_claim_features(claims, policies)
    is_holdout = F.col("claim_date") >= F.lit(score_from)

    model_path = f"{output_root}/rejection_models/{uuid4().hex}"
    rejection.train(claim_features.where(~is_holdout)).save(model_path)
    model = PipelineModel.load(model_path)
    predictions = materialize(rejection.score(model, claim_features.where(is_holdout)))
    metadata = {
        "model": model_path,
        "scored_from": str(score_from),
        **rejection.quality(predictions),
    }
    files.write_text(
        spark, f"{output_root}/rejection_model.json", json.dumps(metadata, indent=2)
    )
    return predictions.select("claim_id", "was_rejected", "reject_probability")


def claim_cost_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 17), days: int = 28
) -> DataFrame:
    """Forecast each plan's daily claims cost from ``start``, alongside the actual cost."""
    claims, policies = read_tables(spark, data_dir, "triage_claims", "member_policies")
    return forecast.forecast_daily_costs(
        materialize(forecast.aggregate_daily_costs(claims, policies)), start, days
    )


def claims_cost_by_employer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2026, 6, 17),
    days: int = 28,
) -> DataFrame:
    """Rebuild the tables of historical and forecast claims cost per employer and per segment."""
    output_root = resolve_output_dir(spark, output_dir)
    claims, enrolments = read_tables(spark, data_dir, "triage_claims", "enrolments")
    daily_costs = materialize(cover.aggregate_daily_employer_costs(claims, enrolments))
    employer_costs = cover.forecast_employer_costs(
        daily_costs, read_table(spark, data_dir, "employers"), start, days
    )
    employer_costs = replace_table(
        employer_costs, output_root, "claims_cost_by_employer"
    )
    replace_table(
        cover.aggregate_by_segment(employer_costs),
        output_root,
        "claims_cost_by_segment",
    )
    return employer_costs


def loss_ratio_by_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 7, 16),
    last_day: date = date(2026, 7, 14),
) -> DataFrame:
    """Rebuild the loss ratio table (paid claims / earned premiums) per plan, monthly and overall."""
    tables = read_tables(
        spark, data_dir, "triage_claims", "member_policies", "enrolments"
    )
    loss_ratios = cover.compute_loss_ratios(*tables, first_day, last_day)
    return replace_table(loss_ratios, output_dir, "loss_ratio_by_plan")


def fraud_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    anomaly_fraction: float = anomalies.ANOMALY_FRACTION,
) -> DataFrame:
    """Fit and save a claim anomaly detection model, then score every member with it.

    Claims are deduplicated first so that a repeated load does not cause false positives.
    """
    staged_claims = models.stage_claims(read_table(spark, data_dir, "raw_claims")).drop(
        "description"
    )
    profiles = materialize(
        anomalies.build_member_profiles(models.deduplicate_claims(staged_claims))
    )
    model_path = f"{resolve_output_dir(spark, output_dir)}/fraud_model.json"
    anomalies.ClaimAnomalyModel.fit(profiles, anomaly_fraction).save(spark, model_path)
    return anomalies.ClaimAnomalyModel.load(spark, model_path).score(profiles)
