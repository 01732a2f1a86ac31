"""Security and compliance audits of events and cluster inventory. Reporting only, no enforcement."""
