"""Sales fact table at order-item grain."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from balcao.functions.columns import flag
from balcao.functions.dates import date_key
from balcao.functions.numeric import AMOUNT_TYPE
from balcao.model.dimensions import HASHED_DIMENSIONS, PRODUCT_DIMENSION
from balcao.model.rules import is_cancelled, is_combo
from balcao.operators.frames import union_by_name
from balcao.operators.joins import get_hot_key_threshold
from balcao.operators.marks import mark_first_row_in_place
from balcao.operators.ranking import mark_first_row
from balcao.operators.sieve import BloomFilter
from balcao.operators.slices import SLICE_COLUMN, KeySlices
from balcao.sources.tables import FACT

ORDER_MARKER = "quantidade_pedidos"


def build_sales_fact(trusted: DataFrame, by_date: bool = False) -> DataFrame:
    """Build one fact row per trusted row. The order marker is added last so only fact columns are shuffled.

    If ``by_date`` is set, the same rows are partitioned by sale date to avoid a second shuffle on write.
    """
    items = to_fact_rows(trusted)
    marked_items = (
        _with_order_marker_by_date(items) if by_date else with_order_marker(items)
    )
    return marked_items.selectExpr(*FACT.columns)


def build_fact_from_stored(trusted: DataFrame) -> DataFrame:
    """Like :func:`build_sales_fact` with ``by_date``, but reuse the stored table's date partitioning if possible."""
    items = to_fact_rows(trusted)
    marked_items = mark_first_row_in_place(
        items, "cod_pedido", "cod_material", _row_hash(items), ORDER_MARKER
    )
    return (
        _with_order_marker_by_date(items) if marked_items is None else marked_items
    ).selectExpr(*FACT.columns)


def with_order_marker(items: DataFrame) -> DataFrame:
    """Mark one item per order, so that summing the marker gives the order count.

    The item with the lowest SKU is marked. A row hash breaks ties to keep the result deterministic
    across rebuilds.
    """
    return mark_first_row(
        items, ["cod_pedido"], ["cod_material", _row_hash(items)], ORDER_MARKER
    )


def to_fact_rows(trusted: DataFrame) -> DataFrame:
    """Map trusted rows to the fact schema, omitting the order marker because it would require a shuffle."""
    paid_amount = col("vlr_venda_pago")
    discount = col("vlr_venda_desconto")
    amount_exprs = {
        "receita_liquida": paid_amount,
        "receita_bruta": (paid_amount + discount).cast(AMOUNT_TYPE),
        "desconto": discount,
        "receita_faturada": col("vlr_receita_faturada"),
    }
    is_valid = col("flg_valido") == 1
    fact_rows = trusted.withColumns(
        {
            "id_tempo": date_key("dt_venda"),
            "id_cliente": col("cpf_hash"),
            **{dimension.key_name: dimension.key() for dimension in HASHED_DIMENSIONS},
            **{
                name: when(is_valid, amount).otherwise(0)
                for name, amount in amount_exprs.items()
            },
            "quantidade_itens": lit(1),
            "flg_combo": flag(is_combo()),
            "flg_cancelado": flag(is_cancelled()),
        }
    )
    available_cols = set(fact_rows.columns)
    return fact_rows.selectExpr(
        *(name for name in FACT.columns if name in available_cols)
    )


def _row_hash(items: DataFrame) -> Column:
    return md5(struct(*items.columns).cast("string"))


def _with_order_marker_by_date(items: DataFrame) -> DataFrame:
    """Like :func:`with_order_marker`, but mark orders within their sale date partition.

    Only orders that span multiple dates, have null dates or exceed the hot key threshold need an extra shuffle first.
    """
    item_count, day = count("*"), col("dt_venda")
    needs_shuffle = (
        (F.min(day) != F.max(day))
        | (count(day) < item_count)
        | (item_count > get_hot_key_threshold(items.sparkSession))
    )
    bloom_filter = BloomFilter(
        items.groupBy("cod_pedido")
        .agg(needs_shuffle.alias("_unusual"))
        .where("_unusual"),
        ["cod_pedido"],
    )
    df = union_by_name(
        [bloom_filter.others(items), with_order_marker(bloom_filter.candidates(items))]
    )

    date_slices = KeySlices(items, "dt_venda")
    has_marker = col(ORDER_MARKER).isNotNull()
    df = date_slices.gather(
        df, date_slices.by("cod_pedido", when(has_marker, spark_partition_id()))
    )
    # These keys compress poorly, so recompute them here to keep them out of the shuffle.
    df = df.withColumns(
        {
            PRODUCT_DIMENSION.key_name: PRODUCT_DIMENSION.key(),
            "id_cliente": col("cpf_hash"),
        }
    )
    partition_cols = ("dt_venda", "cod_pedido", SLICE_COLUMN)
    df = df.sortWithinPartitions(*partition_cols, "cod_material", _row_hash(items))
    is_first = (
        row_number().over(Window.partitionBy(*partition_cols).orderBy("cod_material"))
        == 1
    )
    return df.withColumn(ORDER_MARKER, coalesce(ORDER_MARKER, flag(is_first)))
