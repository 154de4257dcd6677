"""Batch loading and maintenance of the four stored tables."""
