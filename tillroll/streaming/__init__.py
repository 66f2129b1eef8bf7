"""Structured Streaming jobs over the orders and products topics."""
