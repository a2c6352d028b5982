"""Batch jobs that read folders or tables and persist their results to stored tables."""
