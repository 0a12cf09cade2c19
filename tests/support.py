"""Helpers for building small inputs and comparing results. All rows built here are synthetic test data."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from balcao.model.trusted import clean_sales
from balcao.operators.joins import HOT_KEY_ROWS_SETTING
from balcao.session import run_concurrently
from balcao.sources import schemas
from balcao.sources.tables import CORE_TABLES, Table
from balcao.sources.warehouse import Warehouse

# Force small inputs onto the large-scale code paths by disabling auto-broadcast joins and lowering the hot key threshold.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "5",
}

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal(18,2)": Decimal,
}

DEFAULT_ITEM = {
    "cod_un_negocio": "UN-1",
    "cod_pedido": "PED-1",
    "cod_material": "SKU-1",
    "cod_material_pai": "PAI-1",
    "apresentacao_combo": "INDIVIDUAL",
    "dt_venda": "2023-12-20",
    "dt_hora_venda": "2023-12-20 10:00:00",
    "cod_ciclo": "202317",
    "des_ciclo": "NATAL",
    "marca_ind": "MARCA-1",
    "categoria_final_nivel1": "CAT-1",
    "regiao": "SUL",
    "uf": "PR",
    "des_cidade": "Vila Um",
    "des_canal_venda_final": "Site",
    "fonte_de_trafego_nivel_1": "3. CRM",
    "des_midia_canal": "email",
    "flg_pedidos_cd": 1,
    "flg_pedidos_pickup": 0,
    "status_oms": "3. Faturado",
    "flg_faturada": 1,
    "flg_aprovada": 1,
    "vlr_receita_faturada": 10,
    "vlr_venda_pago": 10,
    "vlr_venda_desconto": 0,
    "cpf_hash": "aa",
}


def get_sample_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def item(**changes) -> dict:
    """Build a valid raw order item, overriding the defaults with ``changes``."""
    return {**DEFAULT_ITEM, **changes}


def make_change_event(number: int, event_time: str, load_date: str, **changes) -> dict:
    """Build a change event for an order item, overriding the defaults with ``changes``."""
    return item(id_evento=number, ts_evento=event_time, dt_carga=load_date, **changes)


def make_arrow_table(rows: Iterable[Mapping], schema: schemas.Columns) -> pa.Table:
    """Build an Arrow table with the given schema. Dates, timestamps and decimals may be passed as strings."""
    rows = list(rows)
    assert all(row.keys() <= schema.keys() for row in rows)

    def build_column(name: str, data_type: str) -> pa.Array:
        values = [row.get(name) for row in rows]
        if data_type in PARSERS:
            values = [
                None if value is None else PARSERS[data_type](str(value))
                for value in values
            ]
        return pa.array(values, ARROW_TYPES[data_type])

    return pa.table(
        {name: build_column(name, data_type) for name, data_type in schema.items()}
    )


def write_table(
    path: Path | str, rows: Iterable[Mapping], schema: schemas.Columns
) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: schemas.Columns = schemas.SALES,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def make_trusted_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return clean_sales(make_df(spark, rows))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in embedded DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = zip(
        *(
            [_normalize_timestamp(value) for value in column.to_pylist()]
            for column in table.columns
        ),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"\n{actual_row}\nis not\n{expected_row}"


def snapshot_tables(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES, stamps: bool = False
) -> dict[str, list]:
    """Return the sorted rows of each stored table, excluding load timestamps unless ``stamps`` is true."""

    def collect_table(table: Table) -> tuple[str, list]:
        return table.name, collect_sorted_rows(
            warehouse.read(table), *(table.stored_columns if stamps else table.columns)
        )

    return dict(
        run_concurrently(
            warehouse.spark, (partial(collect_table, table) for table in tables)
        )
    )


def list_data_files(warehouse: Warehouse, table: Table) -> set[str]:
    """Return a table's data file paths relative to its directory. Rewritten files get new names."""
    table_dir = Path(warehouse.path(table))
    return {
        str(path.relative_to(table_dir)) for path in table_dir.rglob("part-*.parquet")
    }


def get_query_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _normalize_timestamp(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo is not None
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    both_doubles = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
        if both_doubles
        else actual == expected
    )
