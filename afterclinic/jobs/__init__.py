"""Batch jobs that maintain stored tables. Each is idempotent and safe to interrupt and restart.

Jobs store their tables and progress under `output`; see `workspace.get_job_dir` for the default.
"""
