import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from balcao.functions.dates import from_utc_ntz
from balcao.session import get_scratch_root
from balcao.sources import raw, schemas
from balcao.sources.appends import append_unseen
from balcao.sources.compaction import compact, count_files_per_partition
from balcao.sources.schemas import SchemaError
from balcao.sources.tables import Table
from balcao.sources.warehouse import MissingTableError, Warehouse
from tests.support import (
    list_data_files,
    make_df,
    item,
    settings,
    collect_sorted_rows,
    write_table,
)

COLUMNS = {"n": "int", "day": "date"}
PARTITIONED_TABLE = Table(
    "by_day", "mart", COLUMNS, grain=("n",), partition_by="day", cluster_by=("n",)
)
UNPARTITIONED_TABLE = Table("plain", "mart", COLUMNS)


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def rows(spark, *values: int):
    """Build a DataFrame with one row per value, using the tens digit as the day of the month."""
    return make_df(spark, [{"n": n, "day": day(n // 10)} for n in values], COLUMNS)


def stored(warehouse, table) -> list[int]:
    return [n for (n,) in collect_sorted_rows(warehouse.read(table), "n")]


def test_writes_one_sorted_file_per_partition(spark, warehouse):
    warehouse.write(PARTITIONED_TABLE, rows(spark, 13, 21, 11, 12).repartition(4))
    (partition_file,) = Path(warehouse.path(PARTITIONED_TABLE), "day=2024-01-01").glob(
        "*.parquet"
    )
    assert pq.ParquetFile(partition_file).read().to_pydict() == {"n": [11, 12, 13]}


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(400_000, numPartitions=8).select(
        F.hash("id").alias("n"), lit(day(1)).alias("day")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}):
        warehouse.write(PARTITIONED_TABLE, skewed_df)
    assert len(list_data_files(warehouse, PARTITIONED_TABLE)) >= 4


def test_replace_clears_listed_partitions_and_preserves_others(spark, warehouse):
    warehouse.write(PARTITIONED_TABLE, rows(spark, 11, 21, 31))
    untouched_files = {
        name
        for name in list_data_files(warehouse, PARTITIONED_TABLE)
        if "01-01" in name
    }
    warehouse.replace(PARTITIONED_TABLE, rows(spark, 22, 41), [day(2), day(3), day(9)])
    assert stored(warehouse, PARTITIONED_TABLE) == [11, 22, 41]
    assert untouched_files <= list_data_files(warehouse, PARTITIONED_TABLE)


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_table_can_be_overwritten_from_itself(spark, warehouse, table):
    warehouse.write(table, rows(spark, 11, 21))
    warehouse.write(table, warehouse.read(table).where("n > 20"))
    assert stored(warehouse, table) == [21]


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=lambda table: table.name
)
def test_failed_write_leaves_table_unchanged(spark, warehouse, table):
    warehouse.write(table, rows(spark, 11))
    with pytest.raises(PySparkException, match="no luck"):
        warehouse.write(
            table, warehouse.read(table).where(raise_error("no luck").isNull())
        )
    assert stored(warehouse, table) == [11] and warehouse.abandoned_staging() == []


def test_unpartitioned_table_is_written_once_and_published_via_version_file(
    spark, warehouse, monkeypatch
):
    write_paths, original_save = [], warehouse._save
    monkeypatch.setattr(
        warehouse,
        "_save",
        lambda *args: write_paths.append(args[-1]) or original_save(*args),
    )
    for value in (11, 12, 13):
        warehouse.write(UNPARTITIONED_TABLE, rows(spark, value))
    assert [Path(path).name for path in write_paths] == ["a", "b", "a"] and stored(
        warehouse, UNPARTITIONED_TABLE
    ) == [13]
    Path(warehouse.path(UNPARTITIONED_TABLE), "_version").write_text('{"num')
    assert stored(warehouse, UNPARTITIONED_TABLE) == [12]


@pytest.mark.parametrize(
    ("partitions", "expected"), [([day(2)], [11, 22]), (None, [22])]
)
def test_recovers_from_crash_between_deleting_old_files_and_writing_new_ones(
    spark, warehouse, monkeypatch, tmp_path, partitions, expected
):
    warehouse.write(PARTITIONED_TABLE, rows(spark, 11, 21))

    def delete_old_files_and_crash(*_, **__):
        for name in list_data_files(warehouse, PARTITIONED_TABLE):
            if "01-01" not in name:
                Path(warehouse.path(PARTITIONED_TABLE), name).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_save", delete_old_files_and_crash)
        if partitions:
            warehouse.replace(PARTITIONED_TABLE, rows(spark, 22), partitions)
        else:
            warehouse.write(PARTITIONED_TABLE, rows(spark, 22))

    # All recovery state is stored under the warehouse root, so recovery still works after the directory is moved.
    moved_warehouse = Warehouse(
        spark, shutil.move(warehouse.root, str(tmp_path / "elsewhere"))
    )
    assert (
        stored(moved_warehouse, PARTITIONED_TABLE) == expected
        and moved_warehouse.abandoned_staging() == []
    )
    assert collect_sorted_rows(
        moved_warehouse.read(PARTITIONED_TABLE, [day(2)]), "n"
    ) == [(22,)]
    moved_warehouse.append(PARTITIONED_TABLE, rows(spark, 31))
    assert collect_sorted_rows(
        spark.read.parquet(moved_warehouse.path(PARTITIONED_TABLE)), "n"
    ) == [(n,) for n in [*expected, 31]]
    assert len(moved_warehouse.abandoned_staging()) == 1


def test_read_lists_files_only_in_requested_partitions(spark, warehouse):
    warehouse.write(PARTITIONED_TABLE, rows(spark, 11, 21, 31))
    partition_df = warehouse.read(PARTITIONED_TABLE, [day(2), day(9)])
    assert (
        collect_sorted_rows(partition_df) == [(21, day(2))]
        and len(partition_df.inputFiles()) == 1
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE, [])) == []


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_crash(
    spark, warehouse, monkeypatch
):
    for batch in ([11, 23, 35, 34], [22, 33], [21, 32], [31]):
        warehouse.append(PARTITIONED_TABLE, rows(spark, *batch))
    expected_values = stored(warehouse, PARTITIONED_TABLE)
    untouched_files = {
        f for f in list_data_files(warehouse, PARTITIONED_TABLE) if "01-01" in f
    }
    assert collect_sorted_rows(
        count_files_per_partition(warehouse, PARTITIONED_TABLE)
    ) == [(day(1), 1, 1), (day(2), 3, 3), (day(3), 5, 4)]

    def simulate_crash(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_save", simulate_crash)
        compact(warehouse, PARTITIONED_TABLE, rows_per_file=3)
    assert stored(warehouse, PARTITIONED_TABLE) == expected_values

    compact(warehouse, PARTITIONED_TABLE, rows_per_file=3)
    files = list_data_files(warehouse, PARTITIONED_TABLE)
    assert (
        stored(warehouse, PARTITIONED_TABLE) == expected_values
        and untouched_files < files
        and len(files) <= 4
    )
    (partition_file,) = Path(warehouse.path(PARTITIONED_TABLE), "day=2024-01-02").glob(
        "*.parquet"
    )
    assert pq.ParquetFile(partition_file).read().to_pydict() == {"n": [21, 22, 23]}
    compact(warehouse, PARTITIONED_TABLE, rows_per_file=3)
    assert list_data_files(warehouse, PARTITIONED_TABLE) == files


def test_update_computed_after_crash_applies_to_recovered_table(
    spark, warehouse, monkeypatch
):
    warehouse.write(PARTITIONED_TABLE, rows(spark, 11, 21))

    def simulate_crash(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_save", simulate_crash)
        warehouse.replace(PARTITIONED_TABLE, rows(spark, 22, 31), [day(2)])
    warehouse.replace(
        PARTITIONED_TABLE,
        warehouse.read(PARTITIONED_TABLE).where("n < 30").withColumn("n", col("n") + 1),
        [],
    )
    assert stored(warehouse, PARTITIONED_TABLE) == [12, 23, 31]


def test_append_unseen_deduplicates_within_and_across_batches(spark, warehouse):
    for batch in ([11, 11, 21], [21, 22, 22], [], [11]):
        append_unseen(warehouse, PARTITIONED_TABLE, rows(spark, *batch))
    assert stored(warehouse, PARTITIONED_TABLE) == [11, 21, 22]


def test_append_ignores_orphaned_task_output_from_killed_job(spark, warehouse):
    append_unseen(warehouse, PARTITIONED_TABLE, rows(spark, 11))
    orphaned_task_dir = f"{warehouse.path(PARTITIONED_TABLE)}/_temporary/0/task_202401010000_0001_m_000000"
    rows(spark, 21).write.parquet(orphaned_task_dir, partitionBy="day")
    append_unseen(warehouse, PARTITIONED_TABLE, rows(spark, 21))
    assert stored(warehouse, PARTITIONED_TABLE) == [11, 21]


def test_missing_table_raises_unless_read_or_empty_is_used(warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read(PARTITIONED_TABLE)
    assert warehouse.read_or_empty(PARTITIONED_TABLE).dtypes == list(COLUMNS.items())


def test_truncated_state_file_is_treated_as_empty(warehouse):
    warehouse.save_state("job", {"done": 1})
    assert warehouse.state("job") == {"done": 1}
    Path(warehouse.root, "_state", "job.json").write_text('{"do')
    assert warehouse.state("job") == {}


def test_rejects_forbidden_columns_outside_raw_layer(spark, warehouse):
    nested_df = spark.range(1).selectExpr(
        "array(struct(id AS CPF_Consumidor_Full)) AS extra"
    )
    columns = {"extra": nested_df.schema["extra"].dataType.simpleString()}
    warehouse.write(Table("kept", "raw", columns), nested_df)
    with pytest.raises(SchemaError, match="cpf_consumidor_full"):
        warehouse.write(Table("leaky", "mart", columns), nested_df)


def test_raw_schema_error_lists_mismatched_columns(spark, tmp_path):
    columns = {
        name: dtype for name, dtype in schemas.SALES.items() if name != "des_cupom"
    } | {"dt_venda": "string"}
    write_table(tmp_path / "tb_vendas.parquet", [item()], columns)
    with pytest.raises(
        SchemaError, match="dt_venda is string and should be date; des_cupom is missing"
    ):
        raw.SALES.load(spark, str(tmp_path))


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    sales_df = make_df(spark, [item(dt_hora_venda="2023-11-05 06:30:00.000001")])
    sales_df.withColumn("dt_hora_venda", from_utc_ntz("dt_hora_venda")).write.parquet(
        raw.SALES.path(str(tmp_path))
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert collect_sorted_rows(
            raw.SALES.load(spark, str(tmp_path))
        ) == collect_sorted_rows(sales_df)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
