"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result can replace a multi-way outer join, with a single shuffle and null-safe keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_file_metadata(df: DataFrame) -> Column | None:
    """Return the metadata struct with each row's file and row index, or None if not read directly from Parquet."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return None
    return (
        metadata
        if "row_index" in df.select(metadata).schema[0].dataType.names
        else None
    )


def create_values_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short fixed list, for results that must include every value."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )


def collect_distinct_elements(df: DataFrame, column: str) -> list:
    """Collect an array column's distinct elements to the driver. Use only for low-cardinality values, such as dates."""
    return [value for (value,) in df.select(explode(column)).distinct().collect()]
