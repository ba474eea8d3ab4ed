"""Exact joins, windows and percentiles for skewed data, where one key may hold most rows."""
