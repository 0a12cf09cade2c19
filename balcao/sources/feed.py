"""Streaming Parquet source for the change feed."""

from pyspark.sql import DataFrame, SparkSession

from balcao.files import Location
from balcao.sources import schemas


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a landing directory or a single file using the feed's declared schema."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schemas.to_ddl(schemas.FEED))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
