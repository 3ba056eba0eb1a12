"""Batch jobs that write the lake layers. Each job is idempotent and commits its output atomically."""
