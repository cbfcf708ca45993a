"""Partitioning and parallelism helpers."""

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame with fewer input files than cores; leave larger ones unchanged.

    A few compact files can take minutes of text processing while producing only a few tasks.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
