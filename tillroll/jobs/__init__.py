"""Batch jobs that read export files and write or update stored tables."""
