"""Test that customer erasure, and the writes before and after it, avoid shuffling most rows."""

from balcao.sources import schemas
from balcao.sources.erasures import ErasedCustomers, record_erasures
from balcao.sources.tables import Table
from balcao.sources.warehouse import rebalance_partitions
from tests.support import (
    assert_same_rows,
    make_df,
    get_query_plan,
    settings,
    collect_sorted_rows,
)

PARTITIONED_TABLE = Table(
    "by_day", "mart", {"n": "bigint", "day": "int"}, grain=("n",), partition_by="day"
)


def test_non_erased_customers_bypass_join_with_large_erasure_list(
    spark, warehouse, large_scale_plans
):
    request = {"id_registro": 1, "cpf_hash": "C1", "flg_exclusao": 1}
    record_erasures(warehouse, make_df(spark, [request], schemas.CUSTOMER_REGISTRY))
    anonymised_df = ErasedCustomers(warehouse).anonymised(
        spark.range(3).selectExpr("id", "'c' || nullif(id, 0) AS cpf_hash")
    )
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(anonymised_df)
    assert collect_sorted_rows(anonymised_df) == [(0, None), (1, None), (2, "c2")]


def test_rebalance_shuffles_only_misplaced_rows(spark, tmp_path):
    day_expr = "int(if(id % 10100 < 4, id % 10100, id div 10100)) AS day"
    spark.range(40_400, numPartitions=4).selectExpr("id AS n", day_expr).write.parquet(
        str(tmp_path / "rows")
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}):
        df = spark.read.parquet(str(tmp_path / "rows"))
        rebalanced_df = rebalance_partitions(PARTITIONED_TABLE, df)
        # input_file_name() returns an empty string for shuffled rows.
        files = (
            rebalanced_df.selectExpr("input_file_name() AS file")
            .toArrow()["file"]
            .to_pylist()
        )
    assert files.count("") == 12
    assert_same_rows(rebalanced_df, df)
