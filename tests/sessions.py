"""Spark session helpers that produce cluster-scale query plans for small test tables."""

from pyspark.sql import SparkSession


def create_shuffle_session(
    spark: SparkSession, num_partitions: int = 8
) -> SparkSession:
    """Create a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
