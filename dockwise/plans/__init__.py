"""Batch jobs that read input, validate it and write warehouse tables."""
