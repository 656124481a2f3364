"""Idempotent batch jobs that write tables. Each is safe to rerun or restart after a failure.

Each job writes to its own subdirectory of `output_dir`. If `output_dir` is omitted, the job does a
trial run in a new directory under `spark.checkpoint.dir`. The returned DataFrame is read back from
the job's stored output.
"""
