"""Tests for how the load jobs update the warehouse tables."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error

from balcao import cli
from balcao.audits.keys import summarize_grain, check_mart_grains
from balcao.audits.privacy import check_forbidden_columns
from balcao.audits.reconciliation import differences_from_rebuild
from balcao.audits.values import find_unknown_labels
from balcao.marts.customer import customer_mart
from balcao.model.star import StarSchema
from balcao.operators import merge
from balcao.plans.backfill import backfill
from balcao.plans.catch_up import catch_up
from balcao.plans.erasure import audit_customer_hashes, erase_customers
from balcao.plans.full_load import full_load
from balcao.plans.ingest import ingest_export, ingest_export_files
from balcao.plans.masking import mask_taxpayer_numbers
from balcao.plans.merges import merge_fact, merge_trusted
from balcao.plans.refresh import refresh
from balcao.plans.run import RunContext
from balcao.session import get_scratch_root
from balcao.sources import raw, schemas, tables
from balcao.sources.feed import stream_feed
from balcao.sources.tables import DAILY_MART, FACT, TRUSTED
from balcao.sources.warehouse import Warehouse
from balcao.streaming.trusted import keep_trusted_current
from tests.support import (
    assert_same_rows,
    snapshot_tables,
    list_data_files,
    make_change_event,
    make_df,
    item,
    settings,
    collect_sorted_rows,
    write_table,
)

LOAD_DAY = date(2023, 12, 21)
NEXT_DAY = date(2023, 12, 22)

HISTORICAL_SALES = [
    item(cod_pedido="PED-LY", dt_venda="2022-12-22", cpf_hash="bb"),
    item(cod_pedido="PED-OLD", dt_venda="2023-06-01", cpf_hash="cc"),
    item(cod_pedido="PED-SAME", dt_venda="2023-12-10", cpf_hash="BB"),
]
INITIAL_SALES = [
    *HISTORICAL_SALES,
    item(cod_pedido="PED-EDGE", dt_venda="2023-12-08", flg_faturada=None),
    item(),
]
UPDATED_SALES = [
    *HISTORICAL_SALES,
    item(cod_pedido="PED-EDGE", dt_venda="2023-12-08"),
    item(status_oms="4. Cancelado", flg_aprovada=0),
    item(cod_material="SKU-2", marca_ind="MARCA-2"),
    item(cod_pedido="PED-NEW", dt_venda="2023-12-22", uf="BA", cpf_hash="dd"),
]


@pytest.fixture(scope="module")
def loaded_once(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    full_load(warehouse, make_df(spark, INITIAL_SALES), RunContext(LOAD_DAY))
    return warehouse


@pytest.fixture
def loaded(loaded_once, warehouse) -> Warehouse:
    shutil.copytree(loaded_once.root, warehouse.root)
    return warehouse


@pytest.fixture(scope="module")
def rebuilt(spark, tmp_path_factory) -> dict:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("rebuilt")))
    full_load(warehouse, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY))
    return snapshot_tables(warehouse)


def get_rewritten_partitions(warehouse, table, files_before) -> set[str]:
    return {
        name.split("/")[0].removeprefix("dt_venda=")
        for name in list_data_files(warehouse, table) ^ files_before
    }


def read_stored_values(warehouse) -> set:
    arrow_tables = [
        pq.ParquetFile(path).read()
        for path in Path(warehouse.root).rglob("part-*.parquet")
    ]
    return {
        value
        for table in arrow_tables
        for column in table.columns
        for value in column.to_pylist()
    }


def make_erasure_request(spark, customer_hash: str):
    return make_df(
        spark,
        [{"id_registro": 1, "cpf_hash": customer_hash, "flg_exclusao": 1}],
        schemas.CUSTOMER_REGISTRY,
    )


def test_failed_full_load_preserves_existing_tables(spark, loaded):
    before = snapshot_tables(loaded)
    sales_df = make_df(spark, UPDATED_SALES).repartition(2)
    with pytest.raises(PySparkException, match="no luck"):
        full_load(
            loaded,
            sales_df.withColumn("uf", raise_error("no luck").cast("string")),
            RunContext(NEXT_DAY),
        )
    assert snapshot_tables(loaded) == before


def test_refresh_scans_history_once_and_compares_only_matching_partitions(
    spark, loaded, monkeypatch, either_scale
):
    locate_calls = []
    compared_partitions = []
    locate = merge.locate
    plan_changes = merge.plan_changes

    def spy_plan_changes(target_df, *args):
        compared_partitions.append(
            {
                Path(path).parent.name.removeprefix("dt_venda=")
                for path in target_df.inputFiles()
            }
        )
        return plan_changes(target_df, *args)

    monkeypatch.setattr(
        merge, "locate", lambda *args: locate_calls.append(1) or locate(*args)
    )
    monkeypatch.setattr(merge, "plan_changes", spy_plan_changes)
    refresh(
        loaded,
        make_df(spark, [item(cod_pedido="PED-LY", cod_material="SKU-0")]),
        RunContext(NEXT_DAY, 2),
        stop_after=FACT,
    )
    assert (
        locate_calls == [1]
        and compared_partitions == [{"2022-12-22", "2023-12-20"}] * 2
    )
    old_order_df = loaded.read(FACT).where("cod_pedido = 'PED-LY'")
    assert collect_sorted_rows(old_order_df, "cod_material", "quantidade_pedidos") == [
        ("SKU-0", 0),
        ("SKU-1", 1),
    ]


def test_audits_detect_errors_injected_into_stored_tables(spark, loaded):
    fact_df = loaded.read(FACT)
    run = RunContext(LOAD_DAY)

    def get_grain_violations() -> list[tuple]:
        return collect_sorted_rows(
            check_mart_grains(loaded.read_all(tables.MARTS)).where("NOT confere")
        )

    # The test data has a single sales cycle spanning three months, which violates the product mart's declared grain.
    known_violation = (tables.PRODUCT_MART.name, "declared", 3, 1, 1, 0, 3, False)
    assert get_grain_violations() == [known_violation]
    corrupted_columns = {
        "cod_pedido": expr("if(cod_pedido = 'PED-LY', 'PED-STRAY', cod_pedido)"),
        "receita_liquida": expr("if(cod_pedido = 'PED-OLD', 7, receita_liquida)"),
        "quantidade_pedidos": expr("if(cod_pedido = 'PED-1', 0, quantidade_pedidos)"),
    }
    loaded.write(FACT, fact_df.withColumns(corrupted_columns))
    loaded.append(
        DAILY_MART,
        loaded.read(DAILY_MART, ["2023-12-20"]).withColumn("nome_mes", lit("Brumário")),
    )
    loaded.append(tables.GEOGRAPHY, loaded.read(tables.GEOGRAPHY))

    differences_df = differences_from_rebuild(loaded, run)
    assert collect_sorted_rows(
        differences_df,
        "cod_pedido",
        "dt_venda",
        "motivo",
        "receita_tabela",
        "receita_reconstruida",
    ) == [
        (None, date(2023, 12, 20), "values", 20, 10),
        ("PED-1", None, "marker", 10, 10),
        ("PED-LY", None, "missing", 0, 10),
        ("PED-OLD", None, "values", 7, 10),
        ("PED-STRAY", None, "surplus", 10, 0),
    ]
    duplicate_violations = [
        (DAILY_MART.name, grain, 6, 5, 1, 0, 2, False) for grain in ("declared", "key")
    ]
    assert get_grain_violations() == [*duplicate_violations, known_violation]
    duplicate_keys_df = summarize_grain(loaded.read_all(tables.DIMENSIONS)).where(
        "chaves_repetidas > 0"
    )
    assert collect_sorted_rows(duplicate_keys_df) == [(tables.GEOGRAPHY.name, 2, 1, 1)]
    unknown_labels_df = find_unknown_labels(
        loaded.read_all(tables.DIMENSIONS + tables.MARTS)
    )
    assert collect_sorted_rows(unknown_labels_df) == [
        (DAILY_MART.name, "nome_mes", "Brumário", 1)
    ]


def test_masking_matches_premasked_load_and_removes_taxpayer_numbers_from_disk(
    spark, warehouse, tmp_path
):
    # These taxpayer numbers are made up for the test.
    raw_to_masked = {
        "cpf 123.456.789-00!": "cpf [cpf]!",
        "cpf 12345678900!": "cpf [cpf]!",
        "123456789001": "123456789001",
    }

    def make_sales_df(texts):
        free_text_rows = [
            item(cod_pedido=f"PED-{n}", des_cupom=text, des_midia_canal=text)
            for n, text in enumerate(texts)
        ]
        return make_df(spark, [*HISTORICAL_SALES, *free_text_rows])

    expected_warehouse = Warehouse(spark, str(tmp_path / "clean"))
    full_load(
        expected_warehouse, make_sales_df(raw_to_masked.values()), RunContext(LOAD_DAY)
    )
    full_load(warehouse, make_sales_df(raw_to_masked), RunContext(LOAD_DAY))
    files_before = list_data_files(warehouse, FACT)
    for _ in range(2):
        mask_taxpayer_numbers(warehouse, RunContext(LOAD_DAY))
        assert snapshot_tables(warehouse) == snapshot_tables(expected_warehouse)
        assert read_stored_values(warehouse) & raw_to_masked.keys() == {"123456789001"}
    assert get_rewritten_partitions(warehouse, FACT, files_before) == {"2023-12-20"}


def test_loads_after_masking_do_not_reintroduce_taxpayer_numbers(
    spark, loaded, tmp_path
):
    # This taxpayer number is made up for the test.
    pii_fields = {
        "des_cupom": "cpf 123.456.789-00",
        "des_midia_canal": "cpf 123.456.789-00",
    }
    sales_df = make_df(
        spark, [*INITIAL_SALES, item(cod_pedido="PED-TYPED", **pii_fields)]
    )
    event = make_change_event(
        1, "2023-12-22 10:00:00", "2023-12-22", cod_pedido="PED-STREAMED", **pii_fields
    )
    write_table(tmp_path / "feed" / "delivery.parquet", [event], schemas.FEED)

    def assert_masked(order_ids: list[str]):
        for table in (TRUSTED, FACT):
            assert collect_sorted_rows(
                loaded.read(table).where("des_cupom = 'cpf [cpf]'"), "cod_pedido"
            ) == list(zip(order_ids))
        assert pii_fields["des_cupom"] not in read_stored_values(loaded)

    mask_taxpayer_numbers(loaded, RunContext(LOAD_DAY))
    keep_trusted_current(
        stream_feed(spark, str(tmp_path / "feed")), loaded
    ).awaitTermination()
    refresh(loaded, sales_df, RunContext(NEXT_DAY))
    assert_masked(["PED-STREAMED", "PED-TYPED"])
    full_load(loaded, sales_df, RunContext(NEXT_DAY))
    assert_masked(["PED-TYPED"])


def test_full_load_overwrites_previous_load(spark, loaded, rebuilt):
    full_load(loaded, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY))
    assert snapshot_tables(loaded) == rebuilt


def test_refresh_within_window_matches_full_load_and_is_idempotent(
    spark, loaded, rebuilt
):
    files_before = {
        table: list_data_files(loaded, table) for table in (TRUSTED, FACT, DAILY_MART)
    }
    run = RunContext(NEXT_DAY)
    refresh(loaded, make_df(spark, UPDATED_SALES), run)

    assert snapshot_tables(loaded) == rebuilt
    assert collect_sorted_rows(differences_from_rebuild(loaded, run)) == []
    changed_dates = {"2023-12-08", "2023-12-20", "2023-12-22"}
    for table in (TRUSTED, FACT):
        assert (
            get_rewritten_partitions(loaded, table, files_before[table])
            == changed_dates
        )
        assert loaded.read(table).where(col(table.stamp) == run.loaded_at).count() == 4
    assert get_rewritten_partitions(
        loaded, DAILY_MART, files_before[DAILY_MART]
    ) == changed_dates | {"2023-12-10", "2022-12-22"}

    snapshot_with_timestamps = snapshot_tables(loaded, stamps=True)
    refresh(loaded, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY))
    assert snapshot_tables(loaded, stamps=True) == snapshot_with_timestamps


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a crash after a partial write to the given table."""

    def __init__(self, spark, root, failing_table):
        super().__init__(spark, root)
        self.victim = failing_table

    def _save(self, table, df, *args, **kwargs):
        super()._save(
            table, df.limit(1) if table is self.victim else df, *args, **kwargs
        )
        if table is self.victim:
            raise InterruptedError


def test_refresh_recovers_from_repeated_partial_writes(spark, loaded, rebuilt):
    before = snapshot_tables(loaded)
    for failing_table in (TRUSTED, FACT, DAILY_MART, tables.MONTHLY_MART):
        with pytest.raises(InterruptedError):
            refresh(
                FailingWarehouse(spark, loaded.root, failing_table),
                make_df(spark, UPDATED_SALES),
                RunContext(NEXT_DAY),
            )
        assert all(
            rows in (before[name], rebuilt[name])
            for name, rows in snapshot_tables(loaded).items()
        )
    refresh(loaded, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY))
    for table in tables.CORE_TABLES:
        assert (
            collect_sorted_rows(spark.read.parquet(loaded.path(table)), *table.columns)
            == rebuilt[table.name]
        )


@pytest.mark.filterwarnings("ignore:Killed jobs left copies")
@pytest.mark.parametrize(
    "victim",
    [FACT, tables.CUSTOMERS, tables.CUSTOMER_MART],
    ids=lambda table: table.name,
)
def test_erasure_retry_completes_partially_written_table(spark, loaded, victim):
    registry_df = make_erasure_request(spark, "bb")
    with pytest.raises(InterruptedError):
        erase_customers(
            FailingWarehouse(spark, loaded.root, victim), registry_df, LOAD_DAY
        )
    erase_customers(loaded, registry_df, LOAD_DAY)
    stored_rows = collect_sorted_rows(
        spark.read.parquet(loaded.path(victim)), "cpf_hash"
    )
    assert {customer_hash for (customer_hash,) in stored_rows} - {None} == {"aa", "cc"}


def test_later_refresh_completes_window_of_interrupted_refresh(spark, loaded):
    refresh(
        loaded, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY), stop_after=TRUSTED
    )
    later_run = RunContext(date(2023, 12, 24))
    refresh(loaded, make_df(spark, UPDATED_SALES), later_run)
    assert collect_sorted_rows(differences_from_rebuild(loaded, later_run)) == []


def test_refresh_without_raw_input_propagates_trusted_table_downstream(
    spark, loaded, rebuilt
):
    merge_trusted(loaded, make_df(spark, UPDATED_SALES), RunContext(NEXT_DAY))
    refresh(loaded, None, RunContext(NEXT_DAY))
    assert snapshot_tables(loaded) == rebuilt


def test_merge_matches_old_partitions_preserves_descriptions_and_quarantines_invalid_rows(
    spark, loaded
):
    redated_row = item(
        cod_pedido="PED-OLD",
        dt_venda="2023-12-15",
        vlr_venda_pago=99,
        des_cupom="NOVO",
        cpf_hash="ee",
    )
    conflicting_rows = [
        item(cod_pedido="PED-TWICE"),
        item(cod_pedido="PED-TWICE", des_cupom="X"),
    ]
    source_df = make_df(
        spark,
        [
            redated_row,
            redated_row,
            *conflicting_rows,
            item(cod_material=None),
            item(cpf_hash="ff"),
        ],
    )
    for _ in range(2):
        merge_trusted(loaded, source_df, RunContext(NEXT_DAY))

    rows = collect_sorted_rows(
        loaded.read(TRUSTED),
        "cod_pedido",
        "dt_venda",
        "vlr_venda_pago",
        "des_cupom",
        "cpf_hash",
    )
    assert len(rows) == len(INITIAL_SALES)
    assert ("PED-OLD", date(2023, 6, 1), 99, None, "ee") in rows
    assert ("PED-1", date(2023, 12, 20), 10, None, "aa") in rows
    rejected_rows = collect_sorted_rows(
        loaded.read(tables.REJECTED_TRUSTED), "cod_pedido", "motivo"
    )
    assert rejected_rows == [
        ("PED-1", "null_key"),
        ("PED-TWICE", "conflict"),
        ("PED-TWICE", "conflict"),
    ]


def test_adding_lower_sku_to_existing_order_does_not_double_count_order(spark, loaded):
    new_order = [
        item(cod_pedido="PED-NEW", cod_material=sku) for sku in ("SKU-5", "SKU-4")
    ]
    merge_trusted(
        loaded,
        make_df(spark, [item(cod_material="SKU-0"), *new_order]),
        RunContext(NEXT_DAY),
    )
    merge_fact(loaded, RunContext(NEXT_DAY))
    marked_df = loaded.read(FACT).where(
        "quantidade_pedidos = 1 AND cod_pedido IN ('PED-1', 'PED-NEW')"
    )
    assert collect_sorted_rows(marked_df, "cod_pedido", "cod_material") == [
        ("PED-1", "SKU-1"),
        ("PED-NEW", "SKU-4"),
    ]


def test_backfill_drops_partitions_missing_from_source_and_preserves_earlier_files(
    spark, loaded
):
    files_before = list_data_files(loaded, TRUSTED)
    for _ in range(2):
        backfill(
            loaded,
            make_df(spark, [item(), item(), item(dt_venda="2023-06-02")]),
            date(2023, 12, 9),
            RunContext(NEXT_DAY),
        )
    dates = [
        str(day) for (day,) in collect_sorted_rows(loaded.read(TRUSTED), "dt_venda")
    ]
    assert dates == [
        "2022-12-22",
        "2023-06-01",
        "2023-12-08",
        "2023-12-20",
        "2023-12-20",
    ]
    assert get_rewritten_partitions(loaded, TRUSTED, files_before) == {
        "2023-12-10",
        "2023-12-20",
    }


def test_erasure_removes_customer_hash_from_disk_and_preserves_sales(spark, loaded):
    merge_trusted(
        loaded,
        make_df(spark, [item(cod_pedido=None, cpf_hash="bb")]),
        RunContext(LOAD_DAY),
    )
    records = [
        {"id_registro": n, "cpf_hash": "Bb", "flg_exclusao": erasure_flag}
        for n, erasure_flag in enumerate([1, 0])
    ]
    registry_df = make_df(spark, records, schemas.CUSTOMER_REGISTRY)
    files_before = list_data_files(loaded, FACT)
    erase_customers(loaded, registry_df, LOAD_DAY)

    assert not {"bb", "BB"} & read_stored_values(loaded)
    assert get_rewritten_partitions(loaded, FACT, files_before) == {
        "2022-12-22",
        "2023-12-10",
    }
    mart_df = loaded.read(tables.CUSTOMER_MART)
    assert collect_sorted_rows(mart_df, "cpf_hash", "receita_total") == [
        (None, 20),
        ("aa", 10),
        ("cc", 10),
    ]
    assert_same_rows(mart_df, customer_mart(StarSchema.stored(loaded), LOAD_DAY))

    all_files = set(Path(loaded.root).rglob("part-*"))
    erase_customers(loaded, registry_df, LOAD_DAY)
    assert set(Path(loaded.root).rglob("part-*")) == all_files


def test_forbidden_column_audit_checks_on_disk_schemas(spark, loaded, awkward_dir):
    def get_findings() -> list[tuple]:
        report = collect_sorted_rows(
            check_forbidden_columns(loaded, raw.SALES.path(awkward_dir))
        )
        assert len(report) == 26
        return [
            (table, column, violation)
            for table, column, _, present, violation in report
            if present
        ]

    raw_findings = [
        ("tb_vendas", column, False) for column in schemas.FORBIDDEN_COLUMNS
    ]
    assert get_findings() == raw_findings
    nested_pii_df = spark.range(0).selectExpr(
        "struct(id AS CPF_CONSUMIDOR_FULL) AS extra"
    )
    nested_pii_df.write.mode("append").parquet(
        f"{loaded.path(FACT)}/dt_venda=2023-06-01"
    )
    assert get_findings() == [(FACT.name, "cpf_consumidor_full", True), *raw_findings]


def test_export_ingestion_is_idempotent(spark, warehouse, awkward_dir):
    lines_df = raw.EXPORT_LINES.load(spark, awkward_dir)
    for batch_df in (lines_df.where("id_linha < 200"), lines_df, lines_df):
        ingest_export(warehouse, batch_df)
    imported_df = warehouse.read(tables.IMPORTED_SALES)
    skipped_df = warehouse.read(tables.SKIPPED_LINES)
    assert sorted(
        collect_sorted_rows(imported_df, "id_linha")
        + collect_sorted_rows(skipped_df, "id_linha")
    ) == collect_sorted_rows(lines_df, "id_linha")
    assert set(collect_sorted_rows(skipped_df, "situacao")) == {
        ("header",),
        ("field_count",),
        ("bad_value",),
    }
    assert raw.SALES.read(spark, warehouse.path(tables.IMPORTED_SALES)).dtypes == list(
        schemas.SALES.items()
    )


def test_export_lines_are_numbered_per_file_across_input_splits(
    spark, warehouse, tmp_path
):
    lines_by_file = {
        "a.csv": [f"linha {n}" * (n % 3) for n in range(1, 2_001)],
        "b.csv": ["só uma"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        ingest_export_files(warehouse, str(tmp_path / "*.csv"))
    stored_rows = collect_sorted_rows(
        warehouse.read(tables.SKIPPED_LINES), "id_linha", "nome_arquivo", "linha"
    )
    actual = [(n, Path(path).name, text) for n, path, text in stored_rows]
    assert actual == sorted(
        (n, name, text)
        for name, lines in lines_by_file.items()
        for n, text in enumerate(lines, start=1)
    )


def test_ingest_loads_same_named_files_and_confines_taxpayer_numbers_to_raw_layer(
    spark, warehouse, tmp_path
):
    # This taxpayer number is made up for the test.
    taxpayer_number = 98_765_432_199

    def ingest_orders(folder: str, *order_ids: str) -> None:
        rows = (
            item(cod_pedido=order_id, cpf_consumidor_full=taxpayer_number)
            for order_id in order_ids
        )
        export_path = tmp_path / folder / "export.csv"
        export_path.parent.mkdir(exist_ok=True)
        export_path.write_text(
            "".join(
                ";".join(str(row.get(name, "")) for name in schemas.SALES) + "\n"
                for row in rows
            )
        )
        cli.main(
            [
                "ingest",
                "--text",
                "--input",
                str(export_path),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )

    scratch_dir = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_paths = set(scratch_dir.iterdir())
    for batch in (
        ("d1", "A", "B"),
        ("d2", "C", "D"),
        ("d2", "C", "D"),
        ("d1", "A", "E"),
        ("d1", "A", "E"),
    ):
        ingest_orders(*batch)
    assert collect_sorted_rows(warehouse.read(tables.IMPORTED_SALES), "cod_pedido") == [
        ("A",),
        ("B",),
        ("C",),
        ("D",),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.SKIPPED_LINES), "id_linha", "situacao"
    ) == [(2, "changed")]
    non_raw_dirs = (
        {*scratch_dir.iterdir(), *Path(warehouse.root).iterdir()}
        - existing_paths
        - {Path(warehouse.root, "raw")}
    )
    written_bytes = b"".join(
        path.read_bytes()
        for folder in non_raw_dirs
        for path in folder.rglob("*")
        if path.is_file()
    )
    assert (
        str(taxpayer_number).encode() not in written_bytes
        and taxpayer_number.to_bytes(8, "little") not in written_bytes
    )


def test_loads_after_erasure_do_not_reintroduce_erased_customers(
    spark, loaded, tmp_path
):
    erase_customers(loaded, make_erasure_request(spark, "AA"), LOAD_DAY)
    erase_customers(loaded, make_erasure_request(spark, "dd"), LOAD_DAY)
    refresh(
        loaded,
        make_df(spark, [*UPDATED_SALES, item(cod_pedido=None)]),
        RunContext(NEXT_DAY),
    )
    assert collect_sorted_rows(
        audit_customer_hashes(loaded), "cpf_hash", "linhas_fato"
    ) == [(None, 4), ("BB", 1), ("bb", 1), ("cc", 1)]

    events = [
        make_change_event(n, "2023-12-23 08:00:00", "2023-12-23", cod_pedido=f"PED-{n}")
        for n in (7, 8)
    ]
    catch_up(loaded, make_df(spark, events[:1], schemas.FEED))
    write_table(tmp_path / "landing" / "events.parquet", events[1:], schemas.FEED)
    keep_trusted_current(
        stream_feed(spark, str(tmp_path / "landing")), loaded
    ).awaitTermination()
    assert loaded.read(TRUSTED).count() == len(UPDATED_SALES) + 2
    assert not {"aa", "dd"} & read_stored_values(loaded)
    backfill(loaded, make_df(spark, UPDATED_SALES), LOAD_DAY, RunContext(NEXT_DAY))
    assert not {"aa", "dd"} & read_stored_values(loaded)
