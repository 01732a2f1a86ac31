"""Actuarial models for claim rejection risk, member anomaly detection and cost forecasting."""
