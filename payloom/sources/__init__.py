"""Data sources and sinks: Parquet inputs, CSV exports, JSON outputs and the table store."""
