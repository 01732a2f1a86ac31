"""Cluster namespaces referenced by rules and reports."""

DEFAULT_NAMESPACE = "default"
APPLICATION_NAMESPACE = "claims-app"
SECURITY_NAMESPACE = "security"
SYSTEM_NAMESPACES = ("kube-system", "kube-public")
