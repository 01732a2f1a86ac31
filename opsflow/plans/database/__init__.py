"""Database workload: statements, sessions, storage and replicas."""
