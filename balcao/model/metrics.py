"""Exact sales metrics, computed from fact rows at any grain."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count_if,
    explode,
    posexplode,
    size,
    when,
)

from balcao.functions.numeric import ratio, tally, total
from balcao.model.star import StarSchema
from balcao.operators.slices import SLICE_COLUMN, KeySlices


class Ratio(NamedTuple):
    """A metric defined as the ratio of two other metrics."""

    numerator: str
    denominator: str
    scale: int = 1

    def column(self) -> Column:
        return ratio(self.numerator, self.denominator, self.scale)


class DistinctCount(NamedTuple):
    """A metric that counts the distinct values of a fact column, optionally filtered by a flag column."""

    member: str
    flag: str | None = None


# Maps each monetary metric to the fact column it sums.
SUMS = {
    "faturamento": "receita_liquida",
    "receita_bruta": "receita_bruta",
    "desconto_total": "desconto",
}
ITEM_COUNT = "itens_vendidos"
DISTINCT_COUNTS = {
    "pedidos": DistinctCount("cod_pedido"),
    "pedidos_validos": DistinctCount("cod_pedido", "flg_valido"),
    "pedidos_cancelados": DistinctCount("cod_pedido", "flg_cancelado"),
    "clientes_distintos": DistinctCount("id_cliente"),
}
RATIOS = {
    "ticket_medio": Ratio("faturamento", "pedidos_validos"),
    "desconto_medio_pct": Ratio("desconto_total", "receita_bruta", scale=100),
    "taxa_cancelamento_pct": Ratio("pedidos_cancelados", "pedidos", scale=100),
}
METRICS = (*SUMS, ITEM_COUNT, *DISTINCT_COUNTS, *RATIOS)

_ITEM_COUNT_COLUMN = "quantidade_itens"
_FLAG_COLUMNS = tuple(metric.flag for metric in DISTINCT_COUNTS.values() if metric.flag)


def get_base_metrics(
    metrics: Collection[str], ratios: Mapping[str, Ratio] = RATIOS
) -> set[str]:
    """Return the metric names, with each ratio replaced by its numerator and denominator."""
    operands = {
        name: (metric.numerator, metric.denominator) for name, metric in ratios.items()
    }
    return {
        base_metric for name in metrics for base_metric in operands.get(name, [name])
    }


def get_distinct_count_columns(metrics: Collection[str]) -> list[str]:
    """Return the fact columns that need a distinct count for the given metrics."""
    return sorted(
        {
            DISTINCT_COUNTS[name].member
            for name in get_base_metrics(metrics)
            if name in DISTINCT_COUNTS
        }
    )


def compute_sales_metrics(
    fact_df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    slices: KeySlices | None = None,
) -> DataFrame:
    """Group fact rows by ``keys`` and compute the requested metrics.

    Spark would expand every row once per distinct count and once more for the sums. Instead, rows are
    pre-aggregated by group and order, which covers the sums and all three order counts. A second copy is
    needed only when customers are counted too. The first shuffle key includes the order or customer, so
    a skewed group is distributed across all tasks.

    Pre-aggregation does not help when there are nearly as many groups as rows. In that case, pass ``slices`` on
    one of the ``keys`` to repartition before the distinct counts. The result stays partitioned by that column.
    """
    if unknown := sorted(set(metrics) - set(METRICS)):
        raise ValueError(f"Unknown metrics: {', '.join(unknown)}.")
    distinct_cols = get_distinct_count_columns(metrics)
    if distinct_cols and slices:
        totals = _aggregate_by_slice(fact_df, keys, distinct_cols, slices)
    elif distinct_cols:
        totals = _aggregate_by_distinct_value(
            _explode_distinct_columns(fact_df, distinct_cols), keys, distinct_cols
        )
    else:
        sums = [total(column).alias(name) for name, column in SUMS.items()]
        totals = fact_df.groupBy(*keys).agg(
            *sums, tally(_ITEM_COUNT_COLUMN).alias(ITEM_COUNT)
        )
    return totals.select(
        *keys,
        *(
            RATIOS[name].column().alias(name) if name in RATIOS else name
            for name in metrics
        ),
    )


def count_orders_in_slice() -> Column:
    """Return an aggregate expression that counts distinct orders in a group kept small by slicing.

    A distinct count would shuffle the group's labels and sums once per order. ``collect_set`` adds only order codes.
    """
    return size(collect_set("cod_pedido"))


def pre_aggregate(fact_df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate fact rows to ``grain``, to reduce the data before it is replicated across many groups.

    The result is valid input to :func:`compute_sales_metrics` if ``grain`` covers the grouping keys and counted ids.
    """
    sums = (F.sum(name).alias(name) for name in (*SUMS.values(), _ITEM_COUNT_COLUMN))
    return fact_df.groupBy(*grain).agg(
        *sums, *(F.max(name).alias(name) for name in _FLAG_COLUMNS)
    )


def compute_metrics_by_label(
    star: StarSchema, labels: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute metrics over all fact rows in the star schema, grouped by dimension labels."""
    return compute_sales_metrics(star.items(*labels), labels, metrics)


def _explode_distinct_columns(
    fact_df: DataFrame, distinct_cols: list[str]
) -> DataFrame:
    return fact_df.select(
        "*", posexplode(array(*distinct_cols)).alias("_copy", "_member")
    )


def _aggregate_by_slice(
    fact_df: DataFrame, keys: Sequence[str], distinct_cols: list[str], slices: KeySlices
) -> DataFrame:
    """Send each row to the slices of its counted values. Each value counts only in its own, so slices are additive."""
    partitioned = slices.gather(
        fact_df, explode(array_distinct(array(*map(slices.by, distinct_cols))))
    )
    exploded = _explode_distinct_columns(partitioned, distinct_cols).where(
        slices.by("_member") == col(SLICE_COLUMN)
    )
    partials = _aggregate_by_distinct_value(
        exploded, [*keys, SLICE_COLUMN], distinct_cols
    ).drop(SLICE_COLUMN)

    def merge_partials(df: DataFrame) -> DataFrame:
        sums = (
            (total if name in SUMS else tally)(name).alias(name)
            for name in partials.columns
            if name not in keys
        )
        return df.repartition(slices.tasks, slices.key).groupBy(*keys).agg(*sums)

    return slices.apart(partials, lambda df: df, merge_partials)


def _aggregate_by_distinct_value(
    exploded: DataFrame, keys: Sequence[str], distinct_cols: list[str]
) -> DataFrame:
    """Compute all sums and the distinct counts of ``distinct_cols``. The optimiser prunes unused aggregates."""
    is_first_copy = col("_copy") == 0
    per_value = exploded.groupBy(*keys, "_copy", "_member").agg(
        *(
            F.sum(when(is_first_copy, col(column))).alias(name)
            for name, column in SUMS.items()
        ),
        tally(_ITEM_COUNT_COLUMN, is_first_copy).alias(ITEM_COUNT),
        *(F.max(name).alias(name) for name in _FLAG_COLUMNS),
    )

    def count_distinct(metric: DistinctCount) -> Column:
        is_counted = (col("_copy") == distinct_cols.index(metric.member)) & col(
            "_member"
        ).isNotNull()
        return count_if(
            is_counted & (col(metric.flag) == 1) if metric.flag else is_counted
        )

    return per_value.groupBy(*keys).agg(
        *(total(name).alias(name) for name in SUMS),
        tally(ITEM_COUNT).alias(ITEM_COUNT),
        *(
            count_distinct(metric).alias(name)
            for name, metric in DISTINCT_COUNTS.items()
            if metric.member in distinct_cols
        ),
    )
