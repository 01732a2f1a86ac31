"""Data I/O: explicit schemas, shared scratch storage and tables with idempotent writes."""
