"""Input schemas and schema validation."""

from collections.abc import Iterator, Mapping

from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from balcao.functions.numeric import AMOUNT_TYPE

Columns = Mapping[str, str]

# Columns that must not exist outside the raw layer: the taxpayer number (PII) and an unreliable amount.
FORBIDDEN_COLUMNS = ("cpf_consumidor_full", "vlr_receita_bruta_omni")

SALES: Columns = {
    "cod_un_negocio": "string",
    "cod_pedido": "string",
    "cod_material": "string",
    "cod_material_pai": "string",
    "apresentacao_combo": "string",
    "dt_venda": "date",
    "dt_hora_venda": "timestamp_ntz",
    "cod_ciclo": "string",
    "des_ciclo": "string",
    "marca_ind": "string",
    "categoria_final_nivel1": "string",
    "regiao": "string",
    "uf": "string",
    "des_cidade": "string",
    "des_canal_venda_final": "string",
    "fonte_de_trafego_nivel_1": "string",
    "des_midia_canal": "string",
    "des_cupom": "string",
    "flg_pedidos_cd": "int",
    "flg_pedidos_pickup": "int",
    "status_oms": "string",
    "flg_faturada": "int",
    "flg_aprovada": "int",
    "vlr_receita_faturada": AMOUNT_TYPE,
    "vlr_venda_pago": AMOUNT_TYPE,
    "vlr_venda_desconto": AMOUNT_TYPE,
    "cpf_hash": "string",
    "cpf_consumidor_full": "bigint",
    "vlr_receita_bruta_omni": AMOUNT_TYPE,
}

FEED: Columns = {
    "id_evento": "bigint",
    "ts_evento": "timestamp_ntz",
    "dt_carga": "date",
    **SALES,
}

EXPORT_LINES: Columns = {
    "id_linha": "bigint",
    "nome_arquivo": "string",
    "linha": "string",
}

CUSTOMER_REGISTRY: Columns = {
    "id_registro": "bigint",
    "cpf_hash": "string",
    "ts_atualizacao": "timestamp_ntz",
    "regiao": "string",
    "uf": "string",
    "des_cidade": "string",
    "flg_exclusao": "int",
}

PRODUCT_CATALOGUE: Columns = {
    "cod_material": "string",
    "cod_material_pai": "string",
    "nome_produto": "string",
    "marca": "string",
    "categoria": "string",
    "vlr_preco_lista": AMOUNT_TYPE,
}

MEDIA_COSTS: Columns = {
    "id_custo": "bigint",
    "dt_custo": "date",
    "cod_campanha": "string",
    "des_canal_venda_final": "string",
    "fonte_de_trafego_nivel_1": "string",
    "des_midia_canal": "string",
    "vlr_investimento": AMOUNT_TYPE,
}

METRIC_REQUESTS: Columns = {
    "id_consulta": "bigint",
    "metrica": "string",
    "agrupar_por": "string",
    "periodo": "string",
    "filtro_campo": "string",
    "filtro_valor": "string",
}


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def check_schema(table_name: str, actual: StructType, expected: Columns) -> None:
    """Raise ``SchemaError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        (
            f"{name} is {actual_types[name]} and should be {dtype}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, dtype in expected.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def find_forbidden_columns(schema: StructType) -> list[str]:
    """Return the forbidden columns in a schema, including nested fields. Matching is case-insensitive."""
    names = {name.lower() for name in _field_names(schema)}
    return [column for column in FORBIDDEN_COLUMNS if column in names]


def _field_names(dtype: DataType) -> Iterator[str]:
    if isinstance(dtype, StructType):
        for field in dtype:
            yield field.name
            yield from _field_names(field.dataType)
    elif isinstance(dtype, ArrayType):
        yield from _field_names(dtype.elementType)
    elif isinstance(dtype, MapType):
        yield from _field_names(dtype.keyType)
        yield from _field_names(dtype.valueType)
