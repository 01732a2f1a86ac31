"""Readiness checks for canary releases."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import label, series_of
from opsflow.functions.logic import all_of, is_true
from opsflow.functions.times import shift_timestamp
from opsflow.operators.asof import (
    build_validity_intervals,
    filter_to_lookback_range,
    sum_as_of,
)
from opsflow.operators.joins import join_on
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import filter_objects_by_kind

POD_READY = "kube_pod_status_ready"

NUM_CHECKS = 3
CHECK_INTERVAL = timedelta(seconds=30)

# Traffic weights, in percent, at which a release must be analysed before promotion.
REQUIRED_WEIGHTS = (10, 30)


def _map_series_to_deployments(samples: DataFrame, deployments: DataFrame) -> DataFrame:
    """Map each label set to its deployments using an equi-join on pod name prefixes."""
    prefixes = (
        samples.select("labels")
        .distinct()
        .withColumns({"namespace": label("namespace"), "pod": label("pod")})
        .withColumn("length", F.explode(F.sequence(F.lit(0), F.length("pod"))))
        .select("labels", "namespace", F.left("pod", "length").alias("deployment"))
    )
    return join_on(prefixes, deployments.distinct(), deployments.columns, "left_semi")


def evaluate_analysis_runs(objects: DataFrame, samples: DataFrame) -> DataFrame:
    """Count each analysis run's passed checks and determine whether its release can be promoted.

    A check passes if the deployment has reporting pods and all are ready. It fails with no data.
    """
    runs = filter_objects_by_kind(objects, "AnalysisRun").select(
        "uid", "namespace", "created_at", "canary.*"
    )
    check_times = [
        shift_timestamp("created_at", i * CHECK_INTERVAL) for i in range(NUM_CHECKS)
    ]
    checks = runs.withColumn("at", F.explode(F.array(*check_times)))

    join_keys = ["namespace", "deployment"]
    readiness = filter_to_lookback_range(
        samples.where(series_of(POD_READY, condition="true")), checks
    )
    series_deployments = _map_series_to_deployments(readiness, runs.select(*join_keys))
    intervals = join_on(
        build_validity_intervals(readiness), series_deployments, ["labels"]
    )
    unready_counts = sum_as_of(
        checks, intervals, join_keys, {"unready": (F.col("value") < 1).cast("int")}
    )
    run_results = materialize(
        join_on(checks, unready_counts, [*join_keys, "at"], "left")
        .groupBy("uid", "namespace", "release", "weight")
        .agg(F.count_if(F.col("unready") == 0).cast("int").alias("checks_passed"))
        .withColumn("passed", F.col("checks_passed") == NUM_CHECKS)
    )
    has_all_weights = all_of(
        F.bool_or(F.col("weight") == weight) for weight in REQUIRED_WEIGHTS
    )
    can_promote = is_true(
        F.col("release").isNotNull() & has_all_weights & F.bool_and("passed")
    )
    releases = run_results.groupBy("namespace", "release").agg(
        can_promote.alias("promoted")
    )
    return join_on(run_results, releases, ["namespace", "release"], "left")
