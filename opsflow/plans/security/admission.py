"""Apply admission policies to the cluster inventory: validation, defaults and exceptions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.labels import deduplicate_entries, last_value
from opsflow.functions.logic import any_of, is_true, matching_condition_names
from opsflow.functions.text import non_empty
from opsflow.functions.times import parse_iso_date
from opsflow.namespaces import APPLICATION_NAMESPACE, DEFAULT_NAMESPACE
from opsflow.operators.joins import join_on, salted_join
from opsflow.operators.selectors import match_selectors, selector_id
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import filter_live_objects_by_kind

WORKLOAD_NAMESPACES = (DEFAULT_NAMESPACE, APPLICATION_NAMESPACE)

# Defaults for values that a pod or its containers leave unset.
DEFAULT_MANAGER = "platform-team"
DEFAULT_CONTAINER_RESOURCES = {
    "cpu_request": "100m",
    "memory_request": "128Mi",
    "cpu_limit": "500m",
    "memory_limit": "256Mi",
}

# Annotations required on every policy exception.
EXCEPTION_ANNOTATIONS = ("ticket", "approved-by", "review-date")


@dataclass(frozen=True)
class PodPolicy:
    """A validation rule for pods in the given namespaces, or in all if none are given."""

    name: str
    satisfied: Column
    namespaces: Sequence[str] = ()
    exempt: Column | bool = False


def get_pod_policies() -> list[PodPolicy]:
    """Return the four pod admission policies."""

    def all_match(array_col: str, predicate: Callable[[Column], Column]) -> Column:
        return F.coalesce(
            F.forall(array_col, lambda item: is_true(predicate(item))), F.lit(True)
        )

    def has_label(key: str) -> Column:
        return non_empty(last_value("labels", key))

    return [
        PodPolicy(
            "require-labels",
            has_label("team") & has_label("cost-centre"),
            WORKLOAD_NAMESPACES,
        ),
        PodPolicy(
            "require-resource-limits",
            all_match("pod.containers.cpu_limit", non_empty)
            & all_match("pod.containers.memory_limit", non_empty),
            WORKLOAD_NAMESPACES,
            exempt=last_value("annotations", "policy/exempt") == "true",
        ),
        PodPolicy(
            "require-non-root",
            all_match("pod.containers.run_as_non_root", is_true),
            [DEFAULT_NAMESPACE],
        ),
        PodPolicy("block-hostpath", all_match("pod.volumes.host_path", F.isnull)),
    ]


def _match_pod_exceptions(
    pods: DataFrame, objects: DataFrame, policy_names: Sequence[str]
) -> DataFrame:
    """Return the lowest matching exception UID per pod ``uid`` and policy."""
    exceptions = (
        filter_live_objects_by_kind(objects, "PolicyException")
        .select(
            "uid",
            "namespace",
            "waiver.selector",
            F.explode("waiver.policies").alias("policy"),
        )
        .where(F.col("namespace").isNotNull() & F.col("policy").isin(*policy_names))
    )
    exceptions_by_selector = exceptions.groupBy(
        "namespace", selector_id(F.col("selector")).alias("selector"), "policy"
    ).agg(F.min("uid").alias("exception_uid"))
    matches = match_selectors(pods.select("uid", "namespace", "labels"), exceptions)
    return (
        salted_join(
            matches, exceptions_by_selector, ["namespace", "selector"], spread_by="uid"
        )
        .groupBy("uid", "policy")
        .agg(F.min("exception_uid").alias("exception_uid"))
    )


def scan_pods(objects: DataFrame, policies: Sequence[PodPolicy]) -> DataFrame:
    """Return ``pass``, ``fail`` or ``skip`` for each live pod and policy covering its namespace."""
    return _evaluate_policies(
        filter_live_objects_by_kind(objects, "Pod"), objects, policies
    )


def _evaluate_policies(
    pods: DataFrame, objects: DataFrame, policies: Sequence[PodPolicy]
) -> DataFrame:
    def evaluate_policy(policy: PodPolicy) -> Column:
        in_scope = (
            F.col("namespace").isin(*policy.namespaces)
            if policy.namespaces
            else F.lit(True)
        )
        result = F.when(F.lit(policy.exempt), "skip").when(policy.satisfied, "pass")
        return F.struct(
            in_scope.alias("covers"),
            F.lit(policy.name).alias("policy"),
            result.otherwise("fail").alias("result"),
        )

    results = pods.select(
        "uid", "namespace", "name", F.inline(F.array(*map(evaluate_policy, policies)))
    )
    exceptions = _match_pod_exceptions(
        pods, objects, [policy.name for policy in policies]
    )
    effective_result = F.when(F.col("exception_uid").isNotNull(), "skip").otherwise(
        F.col("result")
    )
    return (
        join_on(results.where("covers"), exceptions, ["uid", "policy"], "left")
        .withColumn("result", effective_result)
        .drop("covers")
    )


def with_defaults(pods: DataFrame) -> DataFrame:
    """Apply defaults to ``labels`` and ``containers``, flagging modified pods as ``changed``."""
    defaults = {"managed-by": F.lit(DEFAULT_MANAGER), "namespace": F.col("namespace")}
    default_labels = F.map_entries(F.create_map(*map(F.lit, chain(*defaults.items()))))

    def apply_resource_defaults(container: Column) -> Column:
        resources = [
            F.coalesce(container[name], F.lit(default)).alias(name)
            for name, default in DEFAULT_CONTAINER_RESOURCES.items()
        ]
        return F.struct(container["name"].alias("name"), *resources)

    def has_missing_resources(container: Column) -> Column:
        return any_of(container[name].isNull() for name in DEFAULT_CONTAINER_RESOURCES)

    has_missing_labels = any_of(
        ~F.array_contains("labels.key", key) for key in defaults
    )
    return (
        pods.withColumn("labels", deduplicate_entries(F.col("labels")))
        .withColumn("containers", F.array_compact(F.coalesce("containers", F.array())))
        .withColumn(
            "changed",
            has_missing_labels | F.exists("containers", has_missing_resources),
        )
        # Deduplication keeps the last entry per key, so pod labels override the prepended defaults.
        .withColumn("labels", deduplicate_entries(F.concat(default_labels, "labels")))
        .withColumn("containers", F.transform("containers", apply_resource_defaults))
    )


def preview_pod_defaults(objects: DataFrame) -> DataFrame:
    """Return live workload pods with defaults applied and labels formatted as ``key=value``."""
    pods = filter_live_objects_by_kind(objects, "Pod").where(
        F.col("namespace").isin(*WORKLOAD_NAMESPACES)
    )
    label_pairs = F.transform(
        "labels",
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    defaulted_pods = with_defaults(
        pods.select("uid", "namespace", "labels", "pod.containers")
    )
    return defaulted_pods.select(
        "uid", label_pairs.alias("label_pairs"), "containers", "changed"
    )


def admit_pods(objects: DataFrame, policies: Sequence[PodPolicy]) -> DataFrame:
    """Validate each live pod after applying defaults, and list the violations the defaults fix."""
    pods = filter_live_objects_by_kind(objects, "Pod").select(
        "uid",
        "namespace",
        "name",
        "labels",
        "annotations",
        "pod",
        F.lit(False).alias("changed"),
    )

    def apply_resource_defaults(container: Column) -> Column:
        """Fill in unset requests and limits.

        Unlike :func:`with_defaults`, this preserves null containers and all fields for validation.
        """
        updated = container
        for name, default in DEFAULT_CONTAINER_RESOURCES.items():
            updated = updated.withField(
                name, F.coalesce(container[name], F.lit(default))
            )
        return updated

    def with_version_key(df: DataFrame, is_final: Column) -> DataFrame:
        version_key = F.struct("uid", is_final.alias("final"), "changed")
        return df.withColumn("uid", version_key).select(*pods.columns)

    is_workload_pod = is_true(F.col("namespace").isin(*WORKLOAD_NAMESPACES))
    defaulted_pods = with_defaults(
        pods.where(is_workload_pod).select("*", "pod.containers")
    ).withColumn(
        "pod",
        F.col("pod").withField(
            "containers", F.transform("pod.containers", apply_resource_defaults)
        ),
    )
    pod_versions = with_version_key(pods, ~is_workload_pod).union(
        with_version_key(defaulted_pods, F.lit(True))
    )

    def collect_policies(result: str, final: bool = True) -> Column:
        is_match = (F.col("result") == result) & (F.col("uid.final") == final)
        return F.sort_array(F.collect_set(F.when(is_match, F.col("policy"))))

    failed = collect_policies("fail")
    repaired = F.array_intersect(
        collect_policies("fail", final=False), collect_policies("pass")
    )
    denial_message = F.concat(F.lit("Denied by "), F.array_join(failed, ", "))
    return (
        _evaluate_policies(materialize(pod_versions), objects, policies)
        .groupBy("uid.uid", "namespace", "name")
        .agg(
            F.bool_or("uid.changed").alias("mutated"),
            (F.size(failed) == 0).alias("admitted"),
            failed.alias("failed_policies"),
            collect_policies("skip").alias("skipped_policies"),
            repaired.alias("repaired_policies"),
            F.when(F.size(failed) > 0, denial_message).alias("message"),
        )
    )


def audit_exceptions(objects: DataFrame, as_of_date: date) -> DataFrame:
    """Check each live policy exception for missing annotations and an overdue review."""
    annotations = {key: last_value("annotations", key) for key in EXCEPTION_ANNOTATIONS}
    missing_keys = matching_condition_names(
        {key: ~non_empty(value) for key, value in annotations.items()}
    )
    review_date = parse_iso_date(annotations["review-date"])
    is_current = F.col("review_date") >= F.lit(as_of_date)
    return (
        filter_live_objects_by_kind(objects, "PolicyException")
        .select(
            "uid",
            "namespace",
            "name",
            missing_keys.alias("missing"),
            review_date.alias("review_date"),
        )
        .withColumn("overdue", is_true(~is_current))
        .withColumn("compliant", is_true(is_current) & (F.size("missing") == 0))
    )


def find_missing_defaults(objects: DataFrame) -> DataFrame:
    """Find default objects that are required by a live namespace's labels but do not exist."""
    team = last_value("labels", "team")
    requirements = {
        ("NetworkPolicy", "default-deny-all"): last_value("labels", "enforce-netpol")
        == "true",
        ("RoleBinding", "developer-view"): non_empty(team),
    }
    candidates = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("name"),
            is_required.alias("wanted"),
        )
        for (kind, name), is_required in requirements.items()
    ]
    expected = (
        filter_live_objects_by_kind(objects, "Namespace")
        .select(F.col("name").alias("namespace"), "labels")
        .select("namespace", "labels", F.inline(F.array(*candidates)))
        .where("wanted")
    )
    kinds, names = zip(*requirements, strict=True)
    join_keys = ["namespace", "kind", "name"]
    existing = (
        filter_live_objects_by_kind(objects, *kinds)
        .where(F.col("name").isin(*names))
        .select(*join_keys)
    )
    subject_group = F.when(
        F.col("kind") == "RoleBinding", F.concat(team, F.lit("-developers"))
    )
    return expected.select(*join_keys, subject_group.alias("subject_group")).join(
        existing, join_keys, "left_anti"
    )
