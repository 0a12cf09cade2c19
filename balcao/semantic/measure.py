"""Metric queries driven by the data dictionary. Names are validated and values are never interpreted as SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, lit, when

from balcao.functions.numeric import (
    TOTAL_TYPE,
    percent,
    percent_change,
    ratio,
    tally,
    total,
)
from balcao.model.metrics import compute_sales_metrics
from balcao.model.star import LABELS, StarSchema
from balcao.operators.frames import union_by_name
from balcao.semantic.dictionary import (
    REVENUE,
    ROW_COUNT,
    MartSpec,
    UnsupportedQuestionError,
    find_missing_from_fact,
    select_mart,
)
from balcao.sources.tables import FACT, Table
from balcao.sources.warehouse import Warehouse

_PARSERS = {"string": str, "int": int, "date": date.fromisoformat}


@dataclass(frozen=True)
class Question:
    """A query for ``metrics``, grouped by the ``by`` fields, with the equality filters in ``where``.

    If ``top`` is set, the result is limited to the top N groups by the first metric.
    """

    metrics: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Any] = field(default_factory=dict)
    top: int | None = None

    @property
    def fields(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.where]))


def ask(warehouse: Warehouse, question: Question) -> DataFrame:
    """Compute each metric from the stored table it is routed to, and return one column per metric.

    A metric is null for groups that are missing from its source table.
    """
    return _limit_to_top_groups(
        _combine_metrics(list(route_question(warehouse, question).values()), question),
        question,
    )


def route_question(warehouse: Warehouse, question: Question) -> dict[Table, DataFrame]:
    """Route each metric to a table and return the aggregated result per table, without applying ``top``."""
    metrics_by_mart: dict[MartSpec | None, list[str]] = {}
    for metric in question.metrics:
        metrics_by_mart.setdefault(select_mart(metric, question.fields), []).append(
            metric
        )
    results = {}
    for mart, metrics in metrics_by_mart.items():
        sub_question = replace(question, metrics=metrics, top=None)
        if mart:
            results[mart.table] = aggregate_from_mart(
                warehouse.read(mart.table), mart, sub_question
            )
        else:
            results[FACT] = aggregate_from_fact(
                StarSchema.stored(warehouse), sub_question
            )
    return results


def aggregate_from_mart(df: DataFrame, mart: MartSpec, question: Question) -> DataFrame:
    """Roll up a mart using the aggregations declared in its spec."""
    if missing := mart.lacks(question.metrics, question.fields):
        raise UnsupportedQuestionError(f"{mart.table.name} lacks {', '.join(missing)}.")
    metric_dfs = [
        _compute_share(df, mart, name, question)
        for name in question.metrics
        if name in mart.shares
    ]
    if agg_exprs := [
        _rollup_expression(mart, name).alias(name)
        for name in question.metrics
        if name not in mart.shares
    ]:
        metric_dfs.append(
            df.where(_matches(df, question.where)).groupBy(*question.by).agg(*agg_exprs)
        )
    return _limit_to_top_groups(_combine_metrics(metric_dfs, question), question)


def aggregate_from_fact(star: StarSchema, question: Question) -> DataFrame:
    """Aggregate order items, which is more expensive but gives exact distinct order and customer counts."""
    if missing := find_missing_from_fact(question.metrics, question.fields):
        raise UnsupportedQuestionError(
            f"The fact and its dimensions lack {', '.join(missing)}."
        )
    items = star.items(*(name for name in question.fields if name in LABELS))
    filtered = items.where(_matches(items, question.where))
    return _limit_to_top_groups(
        compute_sales_metrics(filtered, question.by, question.metrics), question
    )


def _rollup_expression(mart: MartSpec, metric: str) -> Column:
    if metric == ROW_COUNT:
        return count("*")
    if metric in mart.means:
        return avg(mart.means[metric])
    if metric in mart.ratios:
        numerator, denominator, scale = mart.ratios[metric]
        return ratio(
            _rollup_expression(mart, numerator),
            _rollup_expression(mart, denominator),
            scale,
        )
    if metric in mart.changes:
        current_col, prior_col = mart.changes[metric]
        return percent_change(
            total(current_col, col(prior_col).isNotNull()), total(prior_col)
        )
    column = mart.sums[0] if metric == REVENUE else metric
    return total(column) if mart.table.columns[column] == TOTAL_TYPE else tally(column)


def _compute_share(
    df: DataFrame, mart: MartSpec, metric: str, question: Question
) -> DataFrame:
    """Compute a share. All filters apply to the numerator; only those on ``within`` fields apply to the denominator."""
    measure, within = mart.shares[metric]
    denominator_filters = {
        column: value for column, value in question.where.items() if column in within
    }
    numerator_filter = _matches(df, question.where)
    grouped = df.where(_matches(df, denominator_filters)).groupBy(*question.by)
    grouped = grouped.agg(
        F.sum(when(numerator_filter, col(measure))).alias("_part"),
        F.sum(measure).alias("_all"),
    )
    denominator = F.sum("_all").over(
        Window.partitionBy(*(column for column in question.by if column in within))
    )
    shares = grouped.withColumn(metric, percent("_part", denominator))
    return (shares.where("_part IS NOT NULL") if question.by else shares).select(
        *question.by, metric
    )


def _combine_metrics(metric_dfs: Sequence[DataFrame], question: Question) -> DataFrame:
    if len(metric_dfs) == 1:
        return metric_dfs[0].select(*question.by, *question.metrics)
    return (
        union_by_name(metric_dfs)
        .groupBy(*question.by)
        .agg(*(F.max(name).alias(name) for name in question.metrics))
    )


def _matches(df: DataFrame, filters: Mapping[str, Any]) -> Column:
    dtypes, predicate = dict(df.dtypes), lit(True)
    for name, value in filters.items():
        try:
            parsed_value = None if value is None else _PARSERS[dtypes[name]](str(value))
        except ValueError:
            raise UnsupportedQuestionError(
                f"{name} is of type {dtypes[name]} and cannot equal {value!r}."
            ) from None
        predicate &= col(name).eqNullSafe(parsed_value)
    return predicate


def _limit_to_top_groups(df: DataFrame, question: Question) -> DataFrame:
    if question.top is None:
        return df
    return df.orderBy(
        desc(question.metrics[0]), *map(asc_nulls_last, question.by)
    ).limit(question.top)
