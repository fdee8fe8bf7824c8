"""Spark session setup for the CLI and tests."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use smaller input partitions because the exports compress up to 100x and are expensive to parse.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Models share most of their generated code, and a build far exceeds the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # The query plans are wide, and Spark would otherwise render each one in full after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Skip building the ICU case mapping tables, which takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def get_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it.

    These settings only affect performance: the library returns the same rows in any session, regardless of
    time zone or ANSI mode.
    """
    builder = SparkSession.builder.appName("stallbook").config(
        map=DEFAULT_SPARK_CONF | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
