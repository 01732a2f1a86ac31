"""Dashboards, service-level objectives and canary checks over scraped metrics."""
