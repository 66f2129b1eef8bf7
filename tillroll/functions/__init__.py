"""Shared column expressions that keep order semantics consistent across jobs."""
