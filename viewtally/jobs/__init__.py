"""Batch jobs that write and maintain stored tables. Each job is safe to interrupt and rerun."""
