"""Audit observed connections against network policies.

An endpoint allows all traffic unless a policy isolates it, in which case a matching allow rule is
required. Pods with the same namespace and matching selectors form an equivalence class, and each
*flow class* (a pair of pod classes with a port and protocol) is evaluated once. Policies are
matched with equi-joins to avoid a cross join between a namespace's connections and its policies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.operators.joins import join_rules, salted_join, union_all
from opsflow.operators.selectors import MATCH_ALL, match_selectors, selector_id
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import filter_live_objects_by_kind

_FLOW_KEYS = (
    "source_namespace",
    "source_pod",
    "target_namespace",
    "target_pod",
    "port",
    "protocol",
)
_FLOW_CLASS_KEYS = tuple(column.replace("_pod", "_selectors") for column in _FLOW_KEYS)
_POLICY_JOIN_KEYS = ("namespace", "selector", "direction")


def _extract_connections(events: DataFrame) -> DataFrame:
    fields = ("pod", "peer_namespace", "peer_pod", "remote_port", "protocol")
    return (
        events.where(F.col("runtime.kind") == "connect")
        .select("event_id", "namespace", *[f"runtime.{field}" for field in fields])
        .toDF("event_id", *_FLOW_KEYS)
    )


def _match_pod_selectors(objects: DataFrame, policies: DataFrame) -> DataFrame:
    """Return the selectors matching each live pod, at most one per subset of its labels."""
    peer_selectors = F.coalesce("allows.peer_selector", F.array())
    policy_selectors = policies.select(
        F.explode(F.array_append(peer_selectors, F.col("selector"))).alias("selector")
    )
    pods = filter_live_objects_by_kind(objects, "Pod").select(
        "namespace", "name", "labels"
    )
    return (
        match_selectors(pods.dropna(subset="namespace"), policy_selectors)
        .groupBy("namespace", "name")
        .agg(F.sort_array(F.collect_set("selector")).alias("selectors"))
    )


def with_endpoint_selectors(flows: DataFrame, pod_selectors: DataFrame) -> DataFrame:
    """Add the selectors that match each flow's source and target.

    The joins are salted to handle skew, since a single pod or external traffic can be a hot key.
    """
    for side in ("target", "source"):
        join_keys = [f"{side}_namespace", f"{side}_pod"]
        selectors_col = f"{side}_selectors"
        selector_lookup = pod_selectors.toDF(*join_keys, selectors_col)
        flows = salted_join(
            flows, selector_lookup, join_keys, F.struct(*_FLOW_KEYS), "left"
        ).withColumn(selectors_col, F.coalesce(selectors_col, F.lit([MATCH_ALL])))
    return flows


def _explode_endpoints(flow_classes: DataFrame) -> DataFrame:
    """Explode each flow class into one row per endpoint and matching selector."""

    def build_endpoint(direction: str, local_side: str, peer_side: str) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            F.col(f"{local_side}_namespace").alias("namespace"),
            F.col(f"{local_side}_selectors").alias("selectors"),
            F.col(f"{peer_side}_namespace").alias("peer_namespace"),
            F.col(f"{peer_side}_selectors").alias("peer_selectors"),
        )

    endpoints = F.array(
        build_endpoint("Egress", "source", "target"),
        build_endpoint("Ingress", "target", "source"),
    )
    return flow_classes.select(*_FLOW_CLASS_KEYS, F.inline(endpoints)).withColumn(
        "selector", F.explode("selectors")
    )


def _get_allowed_peers(policies_by_direction: DataFrame) -> DataFrame:
    """Collect ``allowed_peers`` from the allow rules for each direction that a policy covers."""
    return (
        policies_by_direction.withColumn("entry", F.explode("allows"))
        .where(F.col("entry.direction") == F.col("direction"))
        .groupBy(
            *_POLICY_JOIN_KEYS, "entry.peer_namespace", "entry.port", "entry.protocol"
        )
        .agg(
            F.collect_set(selector_id(F.col("entry.peer_selector"))).alias(
                "allowed_peers"
            )
        )
    )


def _evaluate_endpoints(endpoints: DataFrame, policies: DataFrame) -> DataFrame:
    """Check whether egress and ingress are allowed for each flow class covered by a policy.

    The result is null for a direction in which no policy applies.
    """
    policies_by_direction = policies.withColumn(
        "selector", selector_id(F.col("selector"))
    ).withColumn("direction", F.explode("directions"))
    policy_keys = policies_by_direction.select(*_POLICY_JOIN_KEYS).distinct()
    isolated_endpoints = salted_join(
        endpoints,
        policy_keys,
        _POLICY_JOIN_KEYS,
        F.struct(*_FLOW_CLASS_KEYS),
        "left_semi",
    )
    allowed_endpoints = join_rules(
        endpoints,
        _get_allowed_peers(policies_by_direction),
        exact=_POLICY_JOIN_KEYS,
        optional=["peer_namespace", "port"],
        optional_few=["protocol"],
    ).where(F.arrays_overlap("peer_selectors", "allowed_peers"))
    endpoint_results = union_all(
        df.select(
            *_FLOW_CLASS_KEYS, "direction", F.lit(is_permitted).alias("permitted")
        )
        for df, is_permitted in ((isolated_endpoints, False), (allowed_endpoints, True))
    )

    def is_allowed(direction: str) -> Column:
        return F.max(F.when(F.col("direction") == direction, F.col("permitted")))

    return endpoint_results.groupBy(*_FLOW_CLASS_KEYS).agg(
        is_allowed("Egress").alias("egress_allowed"),
        is_allowed("Ingress").alias("ingress_allowed"),
    )


def audit_connections(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Check whether each connection is allowed by source egress and target ingress policies."""
    policies = (
        filter_live_objects_by_kind(objects, "NetworkPolicy")
        .dropna(subset="namespace")
        .select("namespace", "netpol.*")
    )
    connections = _extract_connections(events)
    pod_selectors = materialize(_match_pod_selectors(objects, policies))
    flows = materialize(
        with_endpoint_selectors(
            connections.select(*_FLOW_KEYS).distinct(), pod_selectors
        )
    )
    class_results = _evaluate_endpoints(
        _explode_endpoints(flows.select(*_FLOW_CLASS_KEYS).distinct()), policies
    )
    flow_results = salted_join(
        flows, class_results, _FLOW_CLASS_KEYS, F.struct(*_FLOW_KEYS)
    )
    return (
        salted_join(
            connections.distinct(),
            flow_results,
            _FLOW_KEYS,
            spread_by="event_id",
            how="left",
        )
        .select("event_id", "egress_allowed", "ingress_allowed")
        .fillna(True)
        .withColumn("allowed", F.col("egress_allowed") & F.col("ingress_allowed"))
    )
