"""Batch jobs that read from a store, compose operators and write the results. All jobs are safe to rerun."""
