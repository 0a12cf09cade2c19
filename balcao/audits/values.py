"""Validation of column values against the data dictionary's allowed values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from balcao.operators.frames import union_by_name
from balcao.semantic.dictionary import ALLOWED_VALUES, SOURCE_VALUES
from balcao.sources.tables import Table


def find_invalid_values(
    df: DataFrame, allowed_values: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each row once per null or disallowed value, with the column in ``campo`` and the value in ``valor``."""
    violations = []
    for name, values in allowed_values.items():
        value = col(name).cast("string")
        violation = struct(lit(name).alias("campo"), value.alias("valor"))
        violations.append(when(value.isNull() | ~value.isin(*values), violation))
    return df.select("*", inline(array(*violations))).where(col("campo").isNotNull())


def find_unknown_source_values(trusted: DataFrame) -> DataFrame:
    """Find invalid values in the trusted table, with the row count and sale date range of each."""
    return (
        find_invalid_values(trusted, SOURCE_VALUES)
        .groupBy("campo", "valor")
        .agg(
            count("*").alias("linhas"),
            F.min("dt_venda").alias("primeira_data"),
            F.max("dt_venda").alias("ultima_data"),
        )
    )


def find_unknown_labels(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count invalid labels in dimensions and marts. Filters on the documented values would miss these rows."""
    invalid_dfs = []
    for table, df in tables.items():
        if allowed_values := {
            name: values
            for name, values in ALLOWED_VALUES.items()
            if name in table.columns
        }:
            invalid_dfs.append(
                find_invalid_values(df, allowed_values).select(
                    lit(table.name).alias("tabela"), "campo", "valor"
                )
            )
    return (
        union_by_name(invalid_dfs)
        .groupBy("tabela", "campo", "valor")
        .agg(count("*").alias("linhas"))
    )
