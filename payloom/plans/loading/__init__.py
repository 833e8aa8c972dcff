"""Ingestion of raw text records: full reloads, incremental deliveries, and loads that quarantine bad records."""
