"""Test shuffle usage in loads and reports, and that results do not depend on partitioning."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count_distinct, expr

from balcao.audits.reconciliation import differences_from_rebuild
from balcao.learning.recommendations import recommend
from balcao.marts.customer import customer_mart
from balcao.marts.daily import DAILY_LABELS, DAILY_METRICS, daily_mart
from balcao.marts.product import product_mart
from balcao.marts.queries import mart_vendas_diarias
from balcao.model.fact import build_sales_fact
from balcao.model.metrics import compute_sales_metrics
from balcao.model.star import StarSchema
from balcao.operators import merge
from balcao.operators.cube import exact_cube
from balcao.operators.sieve import BloomFilter
from balcao.operators.slices import TASK_ROWS_SETTING, KeySlices
from balcao.plans.full_load import full_load
from balcao.plans.run import RunContext
from balcao.session import shuffle_partitions
from balcao.sources import schemas, tables
from balcao.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_df,
    item,
    get_query_plan,
    settings,
    collect_sorted_rows,
    write_table,
)

TODAY = date(2023, 12, 31)
SMALL_TASK_SETTINGS = {TASK_ROWS_SETTING: "8"}
PARTITIONED_TABLE = tables.Table(
    "by_day", "mart", {"n": "bigint", "day": "int"}, grain=("n",), partition_by="day"
)

# Synthetic sales skewed by date, product and customer, with multi-date orders, ties, duplicates and nulls.
SALES = [
    *(
        item(
            cod_pedido=f"PED-{n // 3}" if n % 13 else None,
            cod_material=f"SKU-{n % 2 * (n % 7)}" if n % 17 else None,
            dt_venda=f"2023-12-{20 if n < 30 else 10 + n % 4}",
            cpf_hash=("aa", "aa", None, f"c{n % 3}")[n % 4],
            status_oms="3. Faturado" if n % 5 else "4. Cancelado",
            flg_aprovada=int(n % 11 > 0),
            vlr_venda_pago=n,
        )
        for n in range(48)
    ),
    *[item(cod_pedido="PED-COPIED")] * 9,
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("moved")))
    required_tables = [
        tables.TRUSTED,
        *tables.DIMENSIONS,
        tables.FACT,
        tables.DAILY_MART,
    ]
    full_load(warehouse, make_df(spark, SALES), RunContext(TODAY), required_tables)
    return warehouse


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the DataFrames written as Parquet during the test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return written_dfs


def get_shuffle_columns(df) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    return re.findall(r"\) Exchange\n(.*)", get_query_plan(df))


def test_reduce_by_key_shuffles_regular_keys_once_and_handles_skewed_keys(spark):
    df = spark.range(60).selectExpr(
        "if(id < 30, NULL, id div 3) AS key", "id % 7 AS value"
    )

    def count_distinct_by_key(input_df):
        return input_df.groupBy("key").agg(count_distinct("value"))

    assert (
        len(get_shuffle_columns(KeySlices(df, "key").reduce(df, count_distinct_by_key)))
        == 1
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(
            KeySlices(df, "key").reduce(df, count_distinct_by_key),
            count_distinct_by_key(df),
        )


def test_reconciliation_shuffles_row_hashes_sensitive_to_null_position(
    loaded, monkeypatch
):
    original_read = loaded.read
    swapped_columns = {
        "marca_ind": expr("if(cod_pedido = 'PED-COPIED', NULL, marca_ind)"),
        "des_cupom": expr("if(cod_pedido = 'PED-COPIED', 'MARCA-1', des_cupom)"),
    }
    monkeypatch.setattr(
        loaded,
        "read",
        lambda table: original_read(table).withColumns(
            swapped_columns if table is tables.FACT else {}
        ),
    )
    differences = differences_from_rebuild(loaded, RunContext(TODAY))
    assert not any(
        "status_oms" in columns or "nome_mes" in columns
        for columns in get_shuffle_columns(differences)
    )
    assert collect_sorted_rows(differences, "cod_pedido", "motivo") == [
        ("PED-COPIED", "values")
    ]


@pytest.mark.parametrize(
    ("day", "expected"),
    [("id div 4", 0), ("if(id % 4 = 0, 9, id div 4)", 1), ("id % 4", 1)],
)
def test_replaced_partitions_are_shuffled_only_if_spread_across_tasks(
    spark, warehouse, written, day, expected
):
    df = spark.range(32, numPartitions=8).selectExpr("id AS n", f"int({day}) AS day")
    warehouse.write(PARTITIONED_TABLE, df.limit(0))
    warehouse.replace(PARTITIONED_TABLE, df, [])
    assert len(get_shuffle_columns(written[-1])) == expected
    assert len(list_data_files(warehouse, PARTITIONED_TABLE)) == len(
        warehouse.partitions(PARTITIONED_TABLE)
    )
    assert_same_rows(warehouse.read(PARTITIONED_TABLE), df)


def test_product_mart_shuffles_items_once_and_handles_skewed_product(spark, loaded):
    baseline_df = product_mart(StarSchema.stored(loaded))
    assert len(get_shuffle_columns(baseline_df)) == 2
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(product_mart(StarSchema.stored(loaded)), baseline_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("string(nullif(id, 0)) AS key", "id")
    bloom_filter = BloomFilter(df.where("id < 1000"), ["key"])
    candidates = collect_sorted_rows(bloom_filter.candidates(df), "id")
    assert candidates[:1_000] == list(zip(range(1_000))) and len(candidates) < 1_050
    assert sorted(
        candidates + collect_sorted_rows(bloom_filter.others(df), "id")
    ) == list(zip(range(20_000)))


def test_compare_with_large_source_prefilters_target_before_shuffle(
    spark, large_scale_plans
):
    target = spark.range(100).selectExpr("id", "0 AS value", "id % 3 AS day")
    compared = merge.compare_with_target(
        target, target.where("id < 2"), merge.MergeRule(("id",), ("value",), "day")
    )
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(compared)
    assert collect_sorted_rows(compared, "id", merge.MATCHES) == [(0, 1), (1, 1)]


def test_customer_mart_shuffles_once_and_handles_skewed_customer(spark, loaded):
    baseline_df = customer_mart(StarSchema.stored(loaded), TODAY)
    assert len(get_shuffle_columns(baseline_df)) == 1
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(customer_mart(StarSchema.stored(loaded), TODAY), baseline_df)


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_tables_use_zstd_unless_session_sets_codec(spark, warehouse, chosen, codec):
    with settings(spark, chosen):
        warehouse.write(
            PARTITIONED_TABLE, spark.range(3).selectExpr("id AS n", "1 AS day")
        )
    (file_name,) = list_data_files(warehouse, PARTITIONED_TABLE)
    assert (
        pq.read_metadata(Path(warehouse.path(PARTITIONED_TABLE), file_name))
        .row_group(0)
        .column(0)
        .compression
        == codec
    )


def test_daily_mart_counts_skewed_date_exactly_without_shuffling_replicated_rows(
    spark, loaded
):
    star = StarSchema.stored(loaded)
    expected = compute_sales_metrics(
        star.items(*DAILY_LABELS), ["dt_venda", *DAILY_LABELS], DAILY_METRICS
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        mart = daily_mart(star)
    assert not any("_member" in columns for columns in get_shuffle_columns(mart))
    assert_same_rows(mart.select(*expected.columns), expected)


def test_raw_sales_clustered_by_date_are_written_without_shuffle(
    spark, warehouse, written, tmp_path
):
    for day in ("2023-12-19", "2023-12-20"):
        write_table(
            tmp_path / "raw" / f"{day}.parquet", [item(dt_venda=day)] * 2, schemas.SALES
        )
    full_load(
        warehouse,
        spark.read.parquet(str(tmp_path / "raw")),
        RunContext(TODAY),
        [tables.TRUSTED],
    )
    assert get_shuffle_columns(written[-1]) == []
    assert (
        len(list_data_files(warehouse, tables.TRUSTED)) == 2
        and warehouse.read(tables.TRUSTED).count() == 4
    )


def test_fact_by_date_matches_default_build_with_one_file_per_partition(
    spark, loaded, either_scale
):
    trusted = loaded.read(tables.TRUSTED)
    expected = build_sales_fact(trusted).toArrow()
    assert_same_rows(loaded.read(tables.FACT).drop(tables.FACT.stamp), expected)
    assert len(list_data_files(loaded, tables.FACT)) == len(
        loaded.partitions(tables.FACT)
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(build_sales_fact(trusted, by_date=True), expected)


def test_unmatched_target_rows_bypass_join_in_large_upsert(spark, large_scale_plans):
    target = spark.range(6).selectExpr(
        "nullif(id div 2, 0) AS key", "0 AS value", "id % 2 AS day"
    )
    source = spark.range(2, 4).selectExpr("id AS key", "1 AS value", "5L AS day")
    merged = merge.upsert(target, source, merge.MergeRule(("key",), ("value",), "day"))
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(merged)
    unchanged_rows = [(key, 0, day, "kept") for key in (None, 1) for day in (0, 1)]
    assert collect_sorted_rows(merged) == [
        *unchanged_rows,
        (2, 1, 0, "updated"),
        (2, 1, 1, "updated"),
        (3, 1, 5, "inserted"),
    ]


def test_cube_expands_subtotals_after_shuffle_and_scales_partition_count(spark):
    df = spark.range(1_000).selectExpr(
        "id % 3 AS a", "id % 4 AS b", "id % 5 AS c", "id", "string(id) AS x"
    )
    with settings(spark, {TASK_ROWS_SETTING: "1"}):
        cube = exact_cube(df, ["a", "b", "c"], "level", ["id"], {"xs": "x"})
    assert not any(
        "_member" in columns and "_code" in columns
        for columns in get_shuffle_columns(cube)
    )
    assert re.search(r"hashpartitioning\(_member#\d+, 1001\)", get_query_plan(cube))


def test_recommendations_are_scored_and_ranked_after_one_shuffle(spark, loaded):
    baseline_df = recommend(loaded.read(tables.TRUSTED), 2)
    assert len(get_shuffle_columns(baseline_df)) == 1
    with settings(spark, SMALL_TASK_SETTINGS):
        assert_same_rows(recommend(loaded.read(tables.TRUSTED), 2), baseline_df)


def test_daily_mart_write_reuses_aggregation_partitioning_and_scales_partition_count(
    spark, written, tmp_path
):
    write_table(tmp_path / "tb_vendas.parquet", SALES, schemas.SALES)
    with settings(spark, {TASK_ROWS_SETTING: "3"}):
        mart_vendas_diarias(spark, str(tmp_path))
    num_partitions = max(spark.sparkContext.defaultParallelism, 20)
    mart_shuffle = (str(num_partitions), "REPARTITION_BY_NUM")
    calendar_shuffle = (str(shuffle_partitions(spark)), "ENSURE_REQUIREMENTS")
    shuffles = re.findall(
        r"hashpartitioning\(.*, (\d+)\), (\w+)", get_query_plan(written[-1])
    )
    assert shuffles == [mart_shuffle, mart_shuffle, calendar_shuffle]
