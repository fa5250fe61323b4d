"""SparkSession defaults tuned for these jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Commands exit on completion, so inspect them through the event log instead of the Spark UI.
    "spark.ui.enabled": "false",
    # A command runs dozens of small, similar stages. These settings let them reuse generated code
    # and avoid capturing the call site of every column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder, leaving the master, memory and checkpoint dir to the caller or cluster."""
    return SparkSession.builder.appName("tripmill").config(map=SETTINGS)


def open_session() -> SparkSession:
    """Get or create the CLI session. Local mode defaults to one shuffle partition per core."""
    spark = session_builder().getOrCreate()
    sc = spark.sparkContext
    key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(key):
        spark.conf.set(key, sc.defaultParallelism)
    return spark
