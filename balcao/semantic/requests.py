"""Batch evaluation of a table of metric requests."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from balcao.functions.columns import select_by_key
from balcao.functions.periods import PERIOD_FLAGS
from balcao.marts.daily import DAILY_LABELS, DAILY_METRICS
from balcao.model.metrics import (
    pre_aggregate,
    get_distinct_count_columns,
    compute_sales_metrics,
)
from balcao.model.star import StarSchema
from balcao.operators.frames import union_by_name
from balcao.operators.joins import LookupTable, join_null_safe

# Fields that a request may group and filter by.
REQUEST_FIELDS = ("ano_mes", "des_ciclo", *DAILY_LABELS)

# Requests with the same filter, period and grouping form a slice and share one aggregation.
_SLICE_COLUMNS = ("filtro_campo", "filtro_valor", "periodo", "agrupar_por")
# Period membership is encoded as a bitmask. The bit for None (no period filter) is set on every row.
_PERIOD_BITS = {
    name: 1 << position for position, name in enumerate((None, *PERIOD_FLAGS))
}


def answer_requests(star: StarSchema, requests: DataFrame) -> DataFrame:
    """Evaluate each request, returning one ``ok`` row per group or a single ``empty`` or ``refused`` row.

    Metrics use the daily mart's formulas but are computed from order items, so distinct counts are
    never summed and ratios never averaged. Requests stay in a DataFrame throughout: items are matched
    to them by an equi-join on the filter, regardless of the number of requests.
    """
    is_allowed = _is_allowed()
    filter_value = when(col("filtro_campo").isNotNull(), col("filtro_valor"))
    accepted = requests.where(is_allowed).withColumn("filtro_valor", filter_value)
    slice_metrics = compute_sales_metrics(
        _aggregate_items_by_slice(star, accepted),
        [*_SLICE_COLUMNS, "grupo"],
        DAILY_METRICS,
    )
    results = join_null_safe(accepted, slice_metrics, _SLICE_COLUMNS).select(
        "id_consulta",
        "grupo",
        when(col("itens_vendidos").isNull(), "empty").otherwise("ok").alias("situacao"),
        select_by_key(
            "metrica", {name: col(name).cast("double") for name in DAILY_METRICS}
        ).alias("valor"),
    )
    rejected = requests.where(~is_allowed).select(
        "id_consulta", lit("refused").alias("situacao")
    )
    return union_by_name([results, rejected])


def _is_allowed() -> Column:
    is_allowed = coalesce(col("metrica").isin(*DAILY_METRICS), lit(False))
    optional_fields = {
        "periodo": PERIOD_FLAGS,
        "agrupar_por": REQUEST_FIELDS,
        "filtro_campo": REQUEST_FIELDS,
    }
    for column, allowed_values in optional_fields.items():
        is_allowed &= coalesce(col(column).isin(*allowed_values), lit(True))
    return is_allowed


def _aggregate_items_by_slice(star: StarSchema, accepted: DataFrame) -> DataFrame:
    """Join order items, pre-aggregated where possible, to every matching slice and add the slice's grouping value.

    Purely additive slices get one row per label combination; only slices with distinct order or customer counts get
    rows with those IDs. A row is replicated only for the filter fields in use and the periods it belongs to.
    """
    id_cols = get_distinct_count_columns(DAILY_METRICS)
    needs_id = {
        id_col: col("metrica").isin(
            [
                name
                for name in DAILY_METRICS
                if id_col in get_distinct_count_columns([name])
            ]
        )
        for id_col in id_cols
    }
    slices = accepted.groupBy(*_SLICE_COLUMNS).agg(
        *(bool_or(needs_id[id_col]).alias(f"conta_{id_col}") for id_col in id_cols)
    )
    period_bit = coalesce(
        *(
            when(col("periodo").eqNullSafe(name), bit)
            for name, bit in _PERIOD_BITS.items()
        )
    )
    slices = slices.withColumns(
        {
            "conta": greatest(*(f"conta_{id_col}" for id_col in id_cols)),
            "bit": period_bit,
        }
    )
    slices = LookupTable(
        slices, ["conta", "filtro_campo", "filtro_valor", "bit"], null_safe=True
    )
    # Safe to collect: names are already validated, so there are at most 2 * 9 * 10 rows.
    slice_types = (
        slices.table.select("conta", "filtro_campo", "bit").distinct().collect()
    )

    period_mask = expr(
        " + ".join(
            f"if({name} = 1, {bit}, 0)" if name else str(bit)
            for name, bit in _PERIOD_BITS.items()
        )
    )
    items = star.items(*REQUEST_FIELDS, *PERIOD_FLAGS).withColumn(
        "periodos", period_mask
    )
    keyed = union_by_name(
        _with_slice_keys(
            df,
            [
                slice_type
                for slice_type in slice_types
                if slice_type.conta == needs_distinct
            ],
        )
        for needs_distinct, df in (
            (True, items),
            (False, pre_aggregate(items, [*REQUEST_FIELDS, "periodos"])),
        )
    )
    # Null out IDs that no request in the slice counts, so partial aggregation can reduce rows before the shuffle.
    masked_ids = {
        id_col: when(col(f"conta_{id_col}"), col(id_col)) for id_col in id_cols
    }
    group_value = select_by_key("agrupar_por", {name: name for name in REQUEST_FIELDS})
    return slices.attach(keyed, "inner").withColumns(
        {**masked_ids, "grupo": group_value}
    )


def _with_slice_keys(df: DataFrame, slice_types: list[Row]) -> DataFrame:
    """Replicate each row for every slice type whose period it belongs to, and add the slice join keys."""
    join_keys = [
        lit(None).cast("struct<conta: boolean, filtro_campo: string, bit: int>")
    ]
    join_keys += [
        struct(*(lit(value).alias(name) for name, value in row.asDict().items()))
        for row in slice_types
    ]
    keyed = df.select("*", inline(array(*join_keys))).where("periodos & bit > 0")
    return keyed.withColumn(
        "filtro_valor",
        select_by_key("filtro_campo", {name: name for name in REQUEST_FIELDS}),
    )
