"""Reconciliation across layers and against the source, and profiling of late changes that a refresh can miss."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from balcao.functions.dates import year_month
from balcao.functions.numeric import percent_change, total, unrounded_percent
from balcao.functions.periods import Period
from balcao.marts.daily import daily_mart
from balcao.model.fact import ORDER_MARKER, to_fact_rows, with_order_marker
from balcao.model.metrics import compute_metrics_by_label
from balcao.model.rules import (
    has_item_key,
    filter_not_null,
    is_cancelled,
    is_valid_sale,
)
from balcao.model.star import StarSchema
from balcao.operators.frames import union_by_name
from balcao.operators.joins import join_null_safe
from balcao.operators.series import cumulative_sum
from balcao.operators.slices import KeySlices
from balcao.plans.merges import TRUSTED_MERGE_RULE
from balcao.plans.run import RunContext
from balcao.plans.summaries import REVENUE_COLUMNS, net_revenue
from balcao.sources import tables
from balcao.sources.tables import ITEM_KEY, Table
from balcao.sources.warehouse import Warehouse

RECONCILED_TABLES = {
    "receita_trusted": tables.TRUSTED,
    "receita_fato": tables.FACT,
    "receita_diarias": tables.DAILY_MART,
    "receita_mensais": tables.MONTHLY_MART,
    "receita_produto": tables.PRODUCT_MART,
    "receita_cupom": tables.COUPON_MART,
}

_DIGEST_COLUMNS = ("_digest_high", "_digest_low")


def reconcile_revenue_by_layer(warehouse: Warehouse, calendar: Period) -> DataFrame:
    """Compare monthly revenue across six stored tables and flag whether it matches to the cent.

    Sales outside ``calendar`` have a null month in the marts, so they get a null month here too.
    """

    def aggregate_revenue(name: str, table: Table) -> DataFrame:
        df = warehouse.read(table)
        revenue = net_revenue(table).alias(name)
        if "ano_mes" in table.columns:
            return df.groupBy("ano_mes").agg(revenue)
        month = when(calendar.holds("dt_venda"), year_month("dt_venda"))
        return df.groupBy("dt_venda").agg(revenue).select(month.alias("ano_mes"), name)

    layer_revenue = union_by_name(
        aggregate_revenue(name, table) for name, table in RECONCILED_TABLES.items()
    )
    monthly_revenue = layer_revenue.groupBy("ano_mes").agg(
        *(total(name).alias(name) for name in RECONCILED_TABLES)
    )
    return monthly_revenue.withColumn(
        "confere", least(*RECONCILED_TABLES) == greatest(*RECONCILED_TABLES)
    )


def differences_from_rebuild(warehouse: Warehouse, run: RunContext) -> DataFrame:
    """Find keys where the stored fact table and daily mart differ from a rebuild from the stored trusted table.

    ``motivo`` is ``missing`` if the key is only in the rebuild, ``surplus`` if it is only in the stored table,
    ``values`` if its rows differ, and ``marker`` if only its order markers differ. Row values are hashed to a
    128-bit digest before the shuffle, and digests are compared only within the same key.
    """
    trusted = warehouse.read(tables.TRUSTED)
    daily = daily_mart(StarSchema.derived(trusted, run.run_date, run.calendar_start))
    rebuilt = {
        # Markers are compared per order and SKU, so it does not matter which row of the first SKU is marked.
        tables.FACT: with_order_marker(
            _compute_row_digests(tables.FACT, to_fact_rows(trusted))
        ),
        tables.DAILY_MART: _compute_row_digests(tables.DAILY_MART, daily),
    }

    def compare_table(table: Table) -> DataFrame:
        stored = _compute_row_digests(table, warehouse.read(table))
        combined = union_by_name(
            [
                stored.withColumn("lado", lit(1)),
                rebuilt[table].withColumn("lado", lit(-1)),
            ]
        )
        key = table.grain[0]
        slices = KeySlices(
            union_by_name([stored.select(key), trusted.select(key)]), key
        )
        return slices.reduce(combined, partial(_find_mismatched_keys, table))

    mismatches = union_by_name(map(compare_table, rebuilt))
    key_columns = (name for table in rebuilt for name in table.grain)
    return mismatches.select(
        "tabela", *key_columns, "motivo", "receita_tabela", "receita_reconstruida"
    )


def _compute_row_digests(table: Table, df: DataFrame) -> DataFrame:
    """Select each row's key, revenue and order marker (if present), plus a digest of the remaining columns."""
    passthrough_columns = [
        name
        for name in (*table.grain, REVENUE_COLUMNS[table], ORDER_MARKER)
        if name in df.columns
    ]
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(
        f"{name} IS NULL, {name}"
        for name in table.columns
        if name not in (*passthrough_columns, ORDER_MARKER)
    )
    return df.selectExpr(
        *passthrough_columns,
        *(
            f"xxhash64({seed}, {hash_inputs}) AS {alias}"
            for seed, alias in enumerate(_DIGEST_COLUMNS)
        ),
    )


def _find_mismatched_keys(table: Table, combined: DataFrame) -> DataFrame:
    side = col("lado")
    order_marker = col(ORDER_MARKER) if ORDER_MARKER in table.columns else lit(0)
    variants = combined.groupBy(
        *table.grain, REVENUE_COLUMNS[table], *_DIGEST_COLUMNS
    ).agg(
        count_if(side > 0).alias("na_tabela"),
        count_if(side < 0).alias("na_reconstrucao"),
        F.sum(side * order_marker).alias("saldo_de_marcas"),
    )
    reason = (
        when(F.sum("na_tabela") == 0, "missing")
        .when(F.sum("na_reconstrucao") == 0, "surplus")
        .when(bool_or(col("na_tabela") != col("na_reconstrucao")), "values")
        .when(F.sum("saldo_de_marcas") != 0, "marker")
    )
    revenue = col(REVENUE_COLUMNS[table])
    per_key = variants.groupBy(*table.grain).agg(
        reason.alias("motivo"),
        total(revenue * col("na_tabela")).alias("receita_tabela"),
        total(revenue * col("na_reconstrucao")).alias("receita_reconstruida"),
    )
    return filter_not_null(per_key, "motivo").withColumn("tabela", lit(table.name))


def find_drifted_items(source: DataFrame, table: DataFrame) -> DataFrame:
    """Find order items whose distinct rows differ between the cleaned source and the trusted table.

    ``motivo`` is ``missing`` if the item is only in the source, ``surplus`` if it is only in the table,
    ``values`` if the merge comparison columns differ, and ``description`` otherwise. Three successive
    aggregations reduce full rows to item keys, which avoids collecting all rows of an item.
    """
    in_source = col("origem")
    combined = union_by_name(
        [source.withColumn("origem", lit(True)), table.withColumn("origem", lit(False))]
    )
    variants = (
        combined.where(has_item_key())
        .groupBy(*tables.TRUSTED.columns)
        .agg(
            bool_or(in_source).alias("na_origem"),
            bool_or(~in_source).alias("na_tabela"),
            total("vlr_venda_pago", is_valid_sale() & in_source).alias(
                "receita_origem"
            ),
            total("vlr_venda_pago", is_valid_sale() & ~in_source).alias(
                "receita_tabela"
            ),
        )
    )
    side_aggs = [bool_or(name).alias(name) for name in ("na_origem", "na_tabela")]
    side_aggs += [
        total(name).alias(name) for name in ("receita_origem", "receita_tabela")
    ]
    has_mismatch = bool_or(col("na_origem") != col("na_tabela"))
    by_values = variants.groupBy(*ITEM_KEY, *TRUSTED_MERGE_RULE.compared).agg(
        *side_aggs, has_mismatch.alias("linha_difere")
    )
    items = by_values.groupBy(*ITEM_KEY).agg(
        *side_aggs,
        bool_or("linha_difere").alias("linha_difere"),
        has_mismatch.alias("valor_difere"),
    )
    reason = (
        when(~col("na_tabela"), "missing")
        .when(~col("na_origem"), "surplus")
        .when(col("valor_difere"), "values")
        .otherwise("description")
    )
    return items.where("linha_difere").select(
        *ITEM_KEY, reason.alias("motivo"), "receita_origem", "receita_tabela"
    )


def compare_summed_and_distinct_counts(
    monthly_mart: DataFrame, star: StarSchema
) -> DataFrame:
    """Measure how much the monthly mart's summed daily order and customer counts exceed the distinct counts."""
    grain = tables.MONTHLY_MART.grain
    exact = compute_metrics_by_label(star, grain, ["pedidos", "clientes_distintos"])
    exact = exact.withColumnsRenamed(
        {"pedidos": "pedidos_exatos", "clientes_distintos": "clientes_exatos"}
    )
    joined = join_null_safe(monthly_mart, exact, grain).selectExpr(
        *grain,
        "pedidos AS pedidos_mart",
        "pedidos_exatos",
        "clientes_distintos AS clientes_mart",
        "clientes_exatos",
    )
    return joined.withColumns(
        {
            f"excesso_{name}_pct": percent_change(f"{name}_mart", f"{name}_exatos")
            for name in ("pedidos", "clientes")
        }
    )


def profile_change_delays(feed: DataFrame, lookback_days: int) -> DataFrame:
    """Count events and cancellations by days from sale date to load date, with cumulative percentages."""
    events = filter_not_null(feed, "dt_venda").select(
        "id_evento",
        datediff("dt_carga", "dt_venda").alias("atraso_dias"),
        is_cancelled().alias("cancelado"),
        "vlr_venda_pago",
    )
    delays = (
        events.distinct()
        .groupBy("atraso_dias")
        .agg(
            count("*").alias("eventos"),
            count_if("cancelado").alias("cancelamentos"),
            total("vlr_venda_pago", col("cancelado")).alias("valor_cancelado"),
        )
    )
    coverage = {
        f"cobertura_{name}_pct": unrounded_percent(
            cumulative_sum(name, [], "atraso_dias"),
            F.sum(name).over(Window.partitionBy()),
        )
        for name in ("eventos", "cancelamentos")
    }
    return delays.withColumns(
        {**coverage, "na_janela": col("atraso_dias") <= lookback_days}
    )
