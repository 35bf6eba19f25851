"""SparkSession builder with settings tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Spark regenerates the full plan description after every stage, which slows iterative jobs.
    "spark.sql.ui.explainMode": "simple",
    # Iterative jobs write many checkpoints; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints use this serializer, and the default Java serializer is much slower.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs reuse the same generated classes; the default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "chattermap",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The recommended settings affect performance only, not results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
