"""Helpers for reading corpus tables and materializing intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from balcao.files import Location
from balcao.session import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return Location(spark, f"{data_dir}/{name}.parquet").exists()


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared scratch space and read it back.

    Unlike a checkpoint, the table is compressed and supports column pruning. Upstream shuffle files are cleaned up
    immediately, so the disk never holds shuffle data from two steps at once.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
