"""Batch jobs that publish tables and files. All jobs are safe to rerun."""
