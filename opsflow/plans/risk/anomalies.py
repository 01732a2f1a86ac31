"""Anomaly detection for members' claim patterns.

There are no fraud labels, so the model is unsupervised: it estimates the mean and covariance of a
few per-member claim features and scores each member by Mahalanobis distance. A high score flags
a member for manual review and is not, by itself, evidence of fraud.
"""

import json
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.sources import files

ANOMALY_FRACTION = 0.01

# Added to every variance to avoid division by zero when a feature is constant.
_VARIANCE_FLOOR = 0.01


def build_member_profiles(clean_claims: DataFrame) -> DataFrame:
    """Summarize clean claims per member, pre-aggregating by day to reduce pooled-account skew."""
    daily_totals = (
        clean_claims.where(F.col("member_id").isNotNull())
        .groupBy("member_id", "claim_date")
        .agg(
            F.count("*").alias("claims"),
            F.sum("claim_amount").alias("amount"),
            F.max("claim_amount").alias("largest"),
            F.count_if(F.col("status") == "pending").alias("pending"),
            F.count_if(F.col("status") == "rejected").alias("rejected"),
        )
    )
    same_day_count = F.when(F.col("claim_date").isNotNull(), F.col("claims")).otherwise(
        1
    )
    return daily_totals.groupBy("member_id").agg(
        F.sum("claims").alias("claims"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.max("largest").alias("largest_amount"),
        F.max(same_day_count).alias("most_in_a_day"),
        F.sum("pending").alias("pending"),
        F.sum("rejected").alias("rejected"),
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build feature columns, log-transformed to be approximately normally distributed."""
    claim_count = F.col("claims")
    return {
        "number_of_claims": F.log(claim_count),
        "mean_amount": F.log(F.col("total_amount").cast("double") / claim_count),
        "largest_amount": F.log("largest_amount"),
        "claims_in_a_day": F.log("most_in_a_day"),
        "pending_share": F.log((F.col("pending") + 1) / (claim_count + 2)),
        "rejected_share": F.log((F.col("rejected") + 1) / (claim_count + 2)),
    }


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("traits", F.array(*_build_feature_columns().values()))


@dataclass(frozen=True)
class ClaimAnomalyModel:
    """Fitted model holding the feature means, covariance matrix and anomaly score threshold."""

    mean: list[float]
    covariance: list[list[float]]
    threshold: float

    @classmethod
    def fit(
        cls, profiles: DataFrame, anomaly_fraction: float = ANOMALY_FRACTION
    ) -> Self:
        """Fit on all members, then refit without the outliers, which can mask one another."""
        members = _with_features(profiles)
        initial_model = cls._fit_to(members, members, anomaly_fraction)
        inliers = members.where(initial_model._distance() <= initial_model.threshold)
        return cls._fit_to(inliers, members, anomaly_fraction)

    @classmethod
    def _fit_to(
        cls, training_df: DataFrame, members: DataFrame, anomaly_fraction: float
    ) -> Self:
        num_features = len(_build_feature_columns())
        features = F.col("traits")
        pairs = list(combinations_with_replacement(range(num_features), 2))
        mean, second_moments = training_df.agg(
            F.array(*[F.avg(features[i]) for i in range(num_features)]),
            F.array(*[F.avg(features[i] * features[j]) for i, j in pairs]),
        ).first()
        mean = [value or 0.0 for value in mean]
        covariance = _VARIANCE_FLOOR * np.eye(num_features)
        for (i, j), moment in zip(pairs, second_moments, strict=True):
            covariance[i, j] += (moment or 0.0) - mean[i] * mean[j]
            covariance[j, i] = covariance[i, j]
        distance = cls(mean, covariance.tolist(), 0.0)._distance()
        threshold = members.agg(
            F.percentile_approx(distance, 1 - anomaly_fraction)
        ).first()[0]
        return cls(mean, covariance.tolist(), threshold or 0.0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, path)))

    def score(self, profiles: DataFrame) -> DataFrame:
        """Add the ``anomaly_score``, ``is_unusual`` and ``main_trait`` columns.

        ``main_trait`` is the feature with the largest absolute z-score.
        """
        abs_z_scores = [
            F.struct(
                (F.abs(self._deviation(i)) / self.covariance[i][i] ** 0.5).alias(
                    "size"
                ),
                F.lit(name).alias("trait"),
            )
            for i, name in enumerate(_build_feature_columns())
        ]
        return (
            _with_features(profiles)
            .withColumn("anomaly_score", self._distance())
            .withColumn("is_unusual", F.col("anomaly_score") > self.threshold)
            .withColumn("main_trait", F.greatest(*abs_z_scores)["trait"])
            .drop("traits")
        )

    def _deviation(self, i: int) -> Column:
        return F.col("traits")[i] - self.mean[i]

    def _distance(self) -> Column:
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(self.covariance)).tolist()
        deviations = [self._deviation(i) for i in range(len(self.mean))]
        whitened = [
            sum(deviations[j] * row[j] for j in range(i + 1))
            for i, row in enumerate(whitening_matrix)
        ]
        return F.sqrt(sum(component**2 for component in whitened))
