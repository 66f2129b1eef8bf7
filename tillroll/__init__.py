"""Batch and streaming order analytics for an online marketplace, on PySpark."""
