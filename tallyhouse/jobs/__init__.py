"""Batch jobs for loading, reporting and incremental table updates. All are safe to interrupt and rerun."""
