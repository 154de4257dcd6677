"""A Spark session tuned for these jobs. The library gives the same results on any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load generates a few hundred classes; cache them for the next file or micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lowercasing IDs does not need the ICU tables, which take seconds to load in every JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing a few months of date partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Recording the Python call site of every Column triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition count are left to the caller."""
    builder = SparkSession.builder.appName("odograph")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
