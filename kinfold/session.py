"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split skewed join partitions, even if that adds an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each sort preallocates a full memory page, and a task on a wide table runs a dozen sorts.
    "spark.buffer.pageSize": "4m",
    # The JVM does not JIT-compile larger methods, which rule lists and wide tables can generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A build generates about 1,000 classes; the default codegen cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Per-session class loaders slow down codegen and are unnecessary with a single session.
    "spark.sql.artifact.isolation.enabled": "false",
    # By default, partition discovery launches one task per partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the Python call site of every column expression doubles the time to build plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(name: str = "kinfold") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONFIG`. The caller sets master, memory and partitions."""
    return SparkSession.builder.appName(name).config(map=SPARK_CONFIG)
