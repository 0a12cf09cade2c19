"""Privacy checks for taxpayer number (CPF) exposure. Results never include the CPF itself."""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    length,
    lit,
    lpad,
    md5,
    replace,
    when,
)

from balcao.model.rules import filter_not_null
from balcao.session import run_concurrently
from balcao.sources import raw
from balcao.sources.schemas import FORBIDDEN_COLUMNS, find_forbidden_columns
from balcao.sources.tables import CORE_TABLES
from balcao.sources.warehouse import Warehouse

CPF_LENGTH = 11


def check_forbidden_columns(warehouse: Warehouse, raw_path: str) -> DataFrame:
    """Report whether each forbidden column is present in the raw table and in each core table.

    Schemas are read from the footers of all stored files rather than from the table definitions.
    """
    spark = warehouse.spark

    def check_table(name: str, layer: str, path: str) -> list[dict]:
        present_columns = find_forbidden_columns(warehouse.schema_on_disk(path))
        return [
            {
                "tabela": name,
                "coluna": column,
                "camada": layer,
                "presente": column in present_columns,
            }
            for column in FORBIDDEN_COLUMNS
        ]

    targets = [(raw.SALES.name, "raw", raw_path)]
    targets += [
        (table.name, table.layer, warehouse.path(table)) for table in CORE_TABLES
    ]
    findings = run_concurrently(
        spark, (partial(check_table, *target) for target in targets)
    )
    report = spark.createDataFrame(
        pa.Table.from_pylist([row for rows in findings for row in rows])
    )
    return report.withColumn("violacao", col("presente") & (col("camada") != "raw"))


def find_cpf_exposure(raw_sales: DataFrame) -> DataFrame:
    """Find orders whose CPF appears in a free-text column, or whose CPF hash is missing or incorrect."""
    digits = col("cpf_consumidor_full").cast("string")
    padded_cpf = lpad(digits, greatest(length(digits), lit(CPF_LENGTH)), "0")

    def contains_cpf(column: str) -> Column:
        return replace(replace(column, lit(".")), lit("-")).contains(padded_cpf)

    checks = {
        "hash_missing": col("cpf_hash").isNull(),
        "hash_mismatch": col("cpf_hash") != md5(padded_cpf),
        "in_coupon": contains_cpf("des_cupom"),
        "in_medium": contains_cpf("des_midia_canal"),
    }
    violations = array(*(when(condition, name) for name, condition in checks.items()))
    df = filter_not_null(raw_sales, "cpf_consumidor_full").select(
        "cod_pedido", explode(violations).alias("problema")
    )
    return (
        filter_not_null(df, "problema")
        .groupBy("cod_pedido", "problema")
        .agg(count("*").alias("linhas"))
    )
