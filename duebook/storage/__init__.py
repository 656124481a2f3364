"""Idempotent Parquet writes, so that reruns and restarts neither lose nor duplicate rows."""
