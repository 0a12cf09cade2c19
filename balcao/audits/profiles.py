"""Data profiles of the raw table and of the changes made by cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    length,
    lit,
    struct,
    when,
)

from balcao.functions.dates import month_start, year_month
from balcao.functions.numeric import safe_divide, tally
from balcao.functions.text import trim_whitespace
from balcao.model.rules import filter_not_null
from balcao.model.trusted import (
    AMOUNT_COLUMNS,
    ZERO_FILL_COLUMNS,
    text_cleaning_expressions,
)
from balcao.operators.frames import create_values_df, union_by_name

RAW_AMOUNTS = (*AMOUNT_COLUMNS, "vlr_receita_bruta_omni")


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column's null and exact distinct counts, plus blanks, padding and max length for strings.

    Value counts are computed in a single scan. Partial aggregation reduces low-cardinality columns before
    the shuffle, and the string checks run once per distinct value.
    """
    columns = df.columns
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(f'string(`{name}`)' for name in columns)})) AS (n, valor)"
    )
    value_counts = (
        unpivoted.groupBy("n", "valor")
        .count()
        .withColumn("coluna", get(lit(columns), "n"))
    )
    value = col("valor")
    trimmed = trim_whitespace("valor")
    is_string = col("coluna").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        union_by_name(
            [value_counts, create_values_df(df.sparkSession, "coluna", columns)]
        )
        .groupBy("coluna")
        .agg(
            tally("count").alias("linhas"),
            tally("count", value.isNull()).alias("nulos"),
            count(value).alias("distintos"),
            when(is_string, tally("count", trimmed == "")).alias("em_branco"),
            when(is_string, tally("count", (trimmed != "") & (trimmed != value))).alias(
                "com_espacos"
            ),
            when(is_string, F.max(length(value))).alias("maior_tamanho"),
        )
    )


def amount_profile(raw_sales: DataFrame) -> DataFrame:
    """Profile each raw amount by month (nulls, signs, min, max, sum, mean) to identify usable revenue columns."""
    profiles = [
        struct(
            lit(name).alias("coluna"),
            count("*").alias("linhas"),
            count_if(col(name).isNull()).alias("nulos"),
            count_if(col(name) < 0).alias("negativos"),
            count_if(col(name) == 0).alias("zeros"),
            F.min(name).alias("minimo"),
            F.max(name).alias("maximo"),
            F.sum(name).alias("soma"),
            safe_divide(F.sum(name), count(name)).alias("media"),
        )
        for name in RAW_AMOUNTS
    ]
    monthly = raw_sales.groupBy(month_start("dt_venda").alias("mes")).agg(
        array(*profiles).alias("perfis")
    )
    return monthly.select(year_month("mes").alias("ano_mes"), inline("perfis"))


def profile_cleaning_changes(raw_sales: DataFrame) -> DataFrame:
    """Count rows changed by cleaning, per column, raw value and cleaned value, excluding null sale dates."""
    changes = [
        (name, col(name) != cleaned, col(name), cleaned)
        for name, cleaned in text_cleaning_expressions().items()
    ]
    changes += [
        (name, col(name).isNull(), lit(None).cast("string"), lit("0"))
        for name in ZERO_FILL_COLUMNS
    ]
    change_structs = [
        when(
            condition,
            struct(
                lit(name).alias("campo"),
                before.alias("valor_bruto"),
                after.alias("valor_tratado"),
            ),
        )
        for name, condition, before, after in changes
    ]
    changes_df = filter_not_null(
        filter_not_null(raw_sales, "dt_venda").select(inline(array(*change_structs))),
        "campo",
    )
    return changes_df.groupBy("campo", "valor_bruto", "valor_tratado").agg(
        count("*").alias("linhas")
    )
