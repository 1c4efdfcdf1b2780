"""The hospital-encounter warehouse: ingest, staging, star schema, checks, exports, analyses."""
