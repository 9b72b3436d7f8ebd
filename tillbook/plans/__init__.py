"""Batch jobs for the bronze, silver and gold layers, the full pipeline and incremental loads."""
