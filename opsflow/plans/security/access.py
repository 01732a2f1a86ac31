"""Audit API requests against the current RBAC roles and bindings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.logic import all_of
from opsflow.operators.joins import join_rules, salted_join
from opsflow.sources.scratch import materialize
from opsflow.sources.tables import filter_live_objects_by_kind

_ACTION_COLUMNS = ("api_group", "resource", "verb")
_ROLE_KEYS = ("role_kind", "role_namespace", "role_name")
_REQUEST_KEYS = ("principal", "user_groups", "namespace", *_ACTION_COLUMNS)


def _user_principal(name: Column) -> Column:
    return F.concat(F.lit("user "), name)


def _group_principal(name: Column) -> Column:
    return F.concat(F.lit("group "), name)


def _get_active_roles(objects: DataFrame) -> DataFrame:
    """Return each live role with its list of ``rules``."""
    is_namespaced = F.col("kind") == "Role"
    roles = filter_live_objects_by_kind(objects, "Role", "ClusterRole").select(
        "kind", F.when(is_namespaced, F.col("namespace")).otherwise(""), "name", "rules"
    )
    return roles.toDF(*_ROLE_KEYS, "rules").dropna()


def _rule_matches_request(rule: Column) -> Column:
    return all_of(
        F.array_contains(rule[f"{column}s"], F.col(column))
        | F.array_contains(rule[f"{column}s"], "*")
        for column in _ACTION_COLUMNS
    )


def _get_role_assignments(objects: DataFrame) -> DataFrame:
    """Return one row per identity, namespace and role, with the lowest binding UID that grants it.

    A null ``namespace`` means the assignment is cluster-wide.
    """
    kind = F.col("subject.kind")
    name = F.col("subject.name")
    service_account = F.concat(
        F.lit("system:serviceaccount:"), "subject.namespace", F.lit(":"), name
    )
    identity = (
        F.when(kind == "User", _user_principal(name))
        .when(kind == "ServiceAccount", _user_principal(service_account))
        .when(kind == "Group", _group_principal(name))
    )
    is_namespaced = F.col("kind") == "RoleBinding"
    scope = F.when(is_namespaced, F.col("namespace"))
    role_namespace = F.when(F.col("binding.role_kind") == "Role", scope).otherwise("")
    return (
        filter_live_objects_by_kind(objects, "RoleBinding", "ClusterRoleBinding")
        .where(~is_namespaced | F.col("namespace").isNotNull())
        .withColumn("subject", F.explode("binding.subjects"))
        .select(
            "uid",
            identity.alias("identity"),
            scope.alias("namespace"),
            "binding.role_kind",
            role_namespace.alias("role_namespace"),
            "binding.role_name",
        )
        .dropna(subset=["identity", *_ROLE_KEYS])
        .groupBy("identity", "namespace", *_ROLE_KEYS)
        .agg(F.min("uid").alias("granted_by"))
    )


def audit_requests(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Return each API request with an ``allowed`` flag and the binding that grants it.

    Audit logs are repetitive, so each distinct request is evaluated once. It is joined to the roles
    its requester holds in that namespace and checked against their rules. Both joins are salted to
    handle skew, since all users may belong to one group and one role may be bound everywhere.
    """
    entries = events.where(F.col("audit").isNotNull()).select(
        "event_id", "namespace", "audit.*"
    )
    group_principals = F.transform(
        F.coalesce("user_groups", F.array()), _group_principal
    )
    request_identities = (
        entries.select(*_REQUEST_KEYS)
        .dropna(subset=list(_ACTION_COLUMNS))
        .distinct()
        .withColumn(
            "identity",
            F.explode(
                F.array_append(group_principals, _user_principal(F.col("principal")))
            ),
        )
    )
    request_roles = join_rules(
        materialize(request_identities),
        _get_role_assignments(objects),
        ["identity"],
        ["namespace"],
    )
    allowed_requests = (
        salted_join(
            request_roles,
            _get_active_roles(objects),
            _ROLE_KEYS,
            spread_by=F.struct(*_REQUEST_KEYS),
        )
        .where(F.exists("rules", _rule_matches_request))
        .groupBy(*_REQUEST_KEYS)
        .agg(F.min("granted_by").alias("granted_by"))
    )
    requests = entries.select("event_id", *_REQUEST_KEYS).distinct()
    return salted_join(
        requests, allowed_requests, _REQUEST_KEYS, spread_by="event_id", how="left"
    ).select(
        "event_id",
        "principal",
        "namespace",
        "resource",
        "verb",
        F.col("granted_by").isNotNull().alias("allowed"),
        "granted_by",
    )


def find_cluster_wide_accounts(objects: DataFrame) -> DataFrame:
    """List the service accounts in cluster role bindings, flagging those with ``cluster-admin``."""
    return (
        filter_live_objects_by_kind(objects, "ClusterRoleBinding")
        .withColumn("subject", F.explode(F.array_distinct("binding.subjects")))
        .where(F.col("subject.kind") == "ServiceAccount")
        .select(
            "uid",
            F.col("name").alias("binding_name"),
            F.col("subject.namespace").alias("account_namespace"),
            F.col("subject.name").alias("account_name"),
            "binding.role_name",
            F.col("binding.role_name")
            .eqNullSafe("cluster-admin")
            .alias("is_cluster_admin"),
        )
    )
