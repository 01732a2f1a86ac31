"""Predict claim rejection probability with a model trained on claim handlers' decisions.

All features are categorical. Claims are aggregated by feature combination before training, so the
optimiser iterates over a few thousand weighted rows regardless of the number of claims.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import any_of, lookup_value
from opsflow.plans.triage.context import with_policy
from opsflow.plans.triage.rules import coverage_violations
from opsflow.sources.scratch import materialized

BOOLEAN_FEATURES = ("no_policy", "not_covered", "over_limit", "outside_cover")
CATEGORICAL_FEATURES = ("service", "plan_type", "amount_band")
FEATURES = (*BOOLEAN_FEATURES, *CATEGORICAL_FEATURES)

# Fixed L2 penalty on the coefficients, so its effect diminishes as the training set grows.
_SHRINKAGE = 30.0


def build_claim_features(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Build each claim's features and ``was_rejected`` label (null without a final decision)."""
    violations = coverage_violations()
    feature_exprs = {
        **violations,
        "outside_cover": any_of(violations.values()),
        "service": F.lower("claim_type"),
        "amount_band": F.coalesce(
            F.floor(F.log2("amount_eur")).cast("string"), F.lit("none")
        ),
        "was_rejected": lookup_value("status", {"rejected": True, "approved": False}),
    }
    claim_features = with_policy(claims, policies).withColumns(feature_exprs)
    return claim_features.select("claim_id", "claim_date", "was_rejected", *FEATURES)


def _count_by_label(claims: DataFrame, *group_cols: str) -> DataFrame:
    labelled_claims = claims.where(F.col("was_rejected").isNotNull())
    label = F.col("was_rejected").cast("double").alias("label")
    return labelled_claims.groupBy(*group_cols, label).agg(
        F.count("*").cast("double").alias("weight")
    )


def train(claim_features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the labelled claims."""
    # One featureless row of weight 0.5 per class keeps the fit defined when a class is missing.
    prior = claim_features.sparkSession.range(0, 2, numPartitions=1).select(
        F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight")
    )
    examples = _count_by_label(claim_features, *FEATURES).unionByName(
        prior, allowMissingColumns=True
    )
    # Sort for a deterministic summation order, so the same claims produce an identical model.
    with materialized(
        examples.fillna(False, list(BOOLEAN_FEATURES)).orderBy(*FEATURES, "label")
    ) as training_data:
        total_weight = training_data.agg(F.sum("weight")).first()[0]
        stages = [
            # Feature hashing needs no vocabulary, so it handles services unseen during training.
            FeatureHasher(
                inputCols=list(CATEGORICAL_FEATURES),
                outputCol="categories",
                numFeatures=1024,
            ),
            VectorAssembler(
                inputCols=[*BOOLEAN_FEATURES, "categories"], outputCol="features"
            ),
            LogisticRegression(
                weightCol="weight", regParam=_SHRINKAGE / total_weight, tol=1e-3
            ),
        ]
        return Pipeline(stages=stages).fit(training_data)


def score(model: PipelineModel, claim_features: DataFrame) -> DataFrame:
    """Add the predicted ``reject_probability`` to each claim."""
    probability = vector_to_array(F.col("probability"))[1].alias("reject_probability")
    return model.transform(claim_features).select(*claim_features.columns, probability)


def quality(predictions: DataFrame) -> dict[str, float | None]:
    """Return class counts and the ROC AUC of the model and the coverage rule on labelled claims."""
    score_cols = {"model_auc": "reject_probability", "cover_rule_auc": "outside_cover"}
    with materialized(_count_by_label(predictions, *score_cols.values())) as counts:
        class_counts = dict(counts.groupBy("label").sum("weight").collect())
        metrics = {
            "approved": int(class_counts.get(0, 0)),
            "rejected": int(class_counts.get(1, 0)),
        }
        evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
        for metric_name, score_col in score_cols.items():
            scores = counts.withColumn("rawPrediction", F.col(score_col).cast("double"))
            metrics[metric_name] = (
                evaluator.evaluate(scores) if len(class_counts) == 2 else None
            )
    return metrics
