"""Predefined jobs. Each takes a SparkSession and a `Dataset` directory, and returns a DataFrame.

Jobs never modify the input dataset. Jobs that write tables also take an output `location`; if it is
omitted, they write to a temporary location that lasts until the application exits.
"""
