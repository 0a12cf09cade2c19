"""Parser for the CSV export of order items: one item per line, ``;``-delimited, no quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get,
    greatest,
    lit,
    nullif,
    split,
    struct,
    when,
)

from balcao.functions.numeric import AMOUNT_TYPE
from balcao.functions.text import matches_fully
from balcao.operators.joins import lookup_join
from balcao.operators.series import cumulative_sum
from balcao.sources.schemas import SALES

SEPARATOR = ";"
HEADER = "header"
FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"
LOADED = "loaded"

# Required format for each data type. Spark's casts alone would also accept padding, signs,
# exponents and partial dates.
_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    AMOUNT_TYPE: _INTEGER_PATTERN + "([.][0-9]{1,2})?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def read_file_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read text files, tagging each line with its full file path, split offset and an ID ordering it in the split."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS nome_arquivo",
        "_metadata.file_block_start AS _start",
        "monotonically_increasing_id() AS _row",
        "value AS linha",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Assign 1-based, per-file line numbers to the materialized output of :func:`read_file_splits`.

    A large file is read as multiple splits. Each split's lines are offset by the line count of the
    preceding splits, so the numbering does not depend on how Spark splits the file.
    """
    split_keys = ["nome_arquivo", "_start"]
    splits_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("_lines"), F.max("_row").alias("_last_row")
    )
    offset = cumulative_sum("_lines", ["nome_arquivo"], "_start") - col("_last_row")
    numbered_df = lookup_join(
        lines_df, splits_df.select(*split_keys, offset.alias("_shift")), split_keys
    )
    return numbered_df.selectExpr("_row + _shift AS id_linha", "nome_arquivo", "linha")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``linha`` into a status (``situacao``) and the raw columns, which are null unless it is ``LOADED``."""
    fields = col("_fields")
    raw_values = {
        name: nullif(get(fields, index), lit("")) for index, name in enumerate(SALES)
    }
    parsed_values = struct(
        *(_parse(raw_values[name], dtype).alias(name) for name, dtype in SALES.items())
    )
    parse_failures = [
        raw_values[name].isNotNull() & col(f"_values.{name}").isNull()
        for name, dtype in SALES.items()
        if dtype in TYPE_PATTERNS
    ]
    first_column = next(iter(SALES))
    status = (
        when(raw_values[first_column] == first_column, HEADER)
        .when(~array_size(fields).eqNullSafe(len(SALES)), FIELD_COUNT)
        .when(greatest(*parse_failures), BAD_VALUE)
        .otherwise(LOADED)
    )
    return (
        lines_df.withColumn("_fields", split("linha", SEPARATOR))
        .withColumn("_values", parsed_values)
        .withColumn("situacao", status)
        .withColumn("_values", when(col("situacao") == LOADED, col("_values")))
        .select(*lines_df.columns, "situacao", "_values.*")
    )


def _parse(value: Column, dtype: str) -> Column:
    return (
        when(matches_fully(value, TYPE_PATTERNS[dtype]), value.try_cast(dtype))
        if dtype in TYPE_PATTERNS
        else value
    )
