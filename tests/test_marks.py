"""Tests for marking the first row per key without shuffling the full rows."""

from datetime import date

from pyspark.sql.functions import col

from balcao.operators.marks import mark_first_row_in_place
from balcao.operators.ranking import mark_first_row
from balcao.plans.full_load import build_derived_table, full_load
from balcao.plans.run import RunContext
from balcao.sources.tables import FACT, TRUSTED
from tests.support import (
    assert_same_rows,
    make_df,
    item,
    get_query_plan,
    settings,
    collect_sorted_rows,
)


def test_in_place_marking_matches_window_with_ties_duplicates_nulls_and_split_files(
    spark, tmp_path
):
    exprs = (
        "nullif(id % 3001, 0) AS key",
        "nullif(pmod(hash(id), 5), 4) AS rank",
        "pmod(hash(-id), 2) AS other",
    )
    writer = spark.range(12_000, numPartitions=2).selectExpr(*exprs).write
    writer.option("parquet.block.size", 4096).parquet(str(tmp_path / "rows"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = spark.read.parquet(str(tmp_path / "rows"))
        marked_df = mark_first_row_in_place(df, "key", "rank", col("other"), "first")
        assert_same_rows(
            marked_df, mark_first_row(df, ["key"], ["rank", "other"], "first")
        )


def test_in_place_marking_returns_none_for_non_file_source(spark):
    assert (
        mark_first_row_in_place(spark.range(3), "id", "id", col("id"), "first") is None
    )


def test_fact_is_built_from_stored_trusted_table_without_shuffling_rows(
    spark, warehouse
):
    run = RunContext(date(2023, 12, 31))
    full_load(
        warehouse,
        make_df(spark, [item(cod_material="SKU-2"), item(dt_venda="2023-12-21")]),
        run,
        [TRUSTED],
    )
    fact_df = build_derived_table(warehouse, FACT, run)
    assert ") Exchange\n" not in get_query_plan(fact_df)
    assert collect_sorted_rows(fact_df, "cod_material", "quantidade_pedidos") == [
        ("SKU-1", 1),
        ("SKU-2", 0),
    ]
