"""Daily upserts that apply late cancellations and billing corrections to the trusted and fact tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from balcao.model.events import OUTSIDE_WINDOW
from balcao.model.fact import ORDER_MARKER, to_fact_rows
from balcao.model.rules import has_item_key
from balcao.model.trusted import AMOUNT_COLUMNS, clean_sales
from balcao.operators import merge
from balcao.operators.frames import collect_distinct_elements, union_by_name
from balcao.operators.joins import lookup_join
from balcao.operators.merge import ACTION_COLUMN, INSERTED, KEPT, MergeRule
from balcao.plans.run import RunContext, resolve_trusted_table
from balcao.session import materialize, run_concurrently
from balcao.sources import schemas
from balcao.sources.privacy import apply_privacy_rules
from balcao.sources.tables import (
    FACT,
    ITEM_KEY,
    REJECTED_FACT,
    REJECTED_TRUSTED,
    TRUSTED,
    Table,
)
from balcao.sources.warehouse import Warehouse, partition_filter

# Only an item's status and amounts change after the sale; descriptive columns keep their initial values.
TRUSTED_MERGE_RULE = MergeRule(
    keys=ITEM_KEY,
    compared=("status_oms", "flg_faturada", "flg_aprovada", *AMOUNT_COLUMNS),
    carried=("flg_valido", "cpf_hash"),
    partition_by=TRUSTED.partition_by,
)
FACT_MERGE_RULE = MergeRule(
    keys=ITEM_KEY,
    compared=(
        "status_oms",
        "receita_liquida",
        "receita_bruta",
        "desconto",
        "receita_faturada",
        "flg_faturada",
        "flg_aprovada",
        "flg_valido",
        "flg_cancelado",
    ),
    partition_by=FACT.partition_by,
)


def find_candidate_dates(
    warehouse: Warehouse, table: Table, run: RunContext, raw: DataFrame | None = None
) -> set[str]:
    """Return the date partitions of ``table`` that may contain orders from the lookback window, stored or in ``raw``.

    An order's items can be in any partition, so this scans the full history, but only by order code.
    """
    orders = [
        _read_trusted_window(warehouse, run),
        *([] if raw is None else [run.in_window(raw)]),
    ]
    orders = union_by_name(df.select("cod_pedido") for df in orders)
    return set(
        map(
            str,
            merge.locate(
                warehouse.read(table), orders, "cod_pedido", table.partition_by
            ),
        )
    )


def merge_trusted(
    warehouse: Warehouse,
    raw: DataFrame,
    run: RunContext,
    dates: Collection[str] | None = None,
) -> DataFrame:
    """Upsert raw rows from the lookback window into the trusted table and return the applied changes.

    Source and target rows are matched by key, regardless of date. Rows with a null key or conflicting
    duplicates are quarantined. ``dates`` is an optional precomputed result of :func:`find_candidate_dates`.
    """
    schemas.check_schema("raw sales", raw.schema, schemas.SALES)
    dates = (
        find_candidate_dates(warehouse, TRUSTED, run, raw) if dates is None else dates
    )
    source = merge.validate_source(
        apply_privacy_rules(warehouse, run.in_window(clean_sales(raw))), ITEM_KEY
    )

    def upsert() -> DataFrame:
        changes = merge.plan_changes(
            warehouse.read(TRUSTED, dates), source.accepted, TRUSTED_MERGE_RULE
        )
        return write_changes(
            warehouse,
            resolve_trusted_table(warehouse),
            changes,
            TRUSTED_MERGE_RULE,
            run,
        )

    quarantine_rejected = partial(
        _quarantine, warehouse, REJECTED_TRUSTED, source.rejected, run
    )
    return run_concurrently(warehouse.spark, [upsert, quarantine_rejected])[0]


def merge_fact(
    warehouse: Warehouse, run: RunContext, dates: Collection[str] | None = None
) -> DataFrame:
    """Upsert trusted rows from the lookback window into the fact table and return the applied changes."""
    dates = find_candidate_dates(warehouse, FACT, run) if dates is None else dates
    source = merge.validate_source(
        to_fact_rows(_read_trusted_window(warehouse, run)),
        ITEM_KEY,
        agree_on=FACT_MERGE_RULE.compared,
    )

    def upsert() -> DataFrame:
        fact = warehouse.read(FACT, dates)
        changes = materialize(
            merge.plan_changes(fact, source.accepted, FACT_MERGE_RULE)
        )
        return write_changes(
            warehouse, FACT, _mark_new_orders(fact, changes), FACT_MERGE_RULE, run
        )

    rejected = source.rejected.withColumn(ORDER_MARKER, lit(0))
    quarantine_rejected = partial(_quarantine, warehouse, REJECTED_FACT, rejected, run)
    return run_concurrently(warehouse.spark, [upsert, quarantine_rejected])[0]


def write_changes(
    warehouse: Warehouse,
    table: Table,
    changes: DataFrame,
    rule: MergeRule,
    run: RunContext,
) -> DataFrame:
    """Overwrite the date partitions affected by ``changes``, updating the load timestamp on changed rows only."""
    changes = materialize(changes)
    warehouse.finish_pending(table)
    dates = collect_distinct_elements(changes, merge.PARTITIONS)
    if dates:
        merged = merge.apply_changes(warehouse.read(table, dates), changes, rule)
        load_timestamp = when(col(ACTION_COLUMN) == KEPT, col(table.stamp)).otherwise(
            lit(run.loaded_at)
        )
        warehouse.replace(table, merged.withColumn(table.stamp, load_timestamp), dates)
    return changes


def read_with_merge_actions(
    warehouse: Warehouse, table: Table, changes: DataFrame, run: RunContext
) -> DataFrame:
    """Read a table after a merge, labelling each row with the merge action from this run."""
    stored = warehouse.read(table)
    is_current_run = col(table.stamp) == run.loaded_at
    changed = stored.where(
        is_current_run
        & partition_filter(table, collect_distinct_elements(changes, merge.PARTITIONS))
    )
    unchanged = stored.where(~is_current_run).withColumn(ACTION_COLUMN, lit(KEPT))
    return union_by_name(
        [
            unchanged,
            lookup_join(changed, changes.select(*ITEM_KEY, ACTION_COLUMN), ITEM_KEY),
        ]
    ).drop(table.stamp)


def compute_merged_trusted(
    trusted: DataFrame, raw: DataFrame, run: RunContext
) -> DataFrame:
    """Return the trusted table that :func:`merge_trusted` would produce, without writing to it."""
    source = merge.validate_source(run.in_window(clean_sales(raw)), ITEM_KEY)
    return merge.upsert(trusted, source.accepted, TRUSTED_MERGE_RULE)


def preview_merge(trusted: DataFrame, raw: DataFrame, run: RunContext) -> DataFrame:
    """Dry-run :func:`merge_trusted` and return the planned action and changed columns for each source key."""
    row_struct = struct(*(name for name in TRUSTED.columns if name not in ITEM_KEY))
    row_in_window = when(col("dt_venda") >= run.window_start, row_struct)
    min_max_by_key = (
        clean_sales(raw)
        .groupBy(*ITEM_KEY)
        .agg(F.min(row_in_window).alias("_least"), F.max(row_in_window).alias("_most"))
    )
    skip_reason = (
        when(col("_least").isNull(), OUTSIDE_WINDOW)
        .when(~has_item_key(), merge.NULL_KEY)
        .when(col("_least") != col("_most"), merge.CONFLICT)
    )
    compared_columns = (f"_least.{name}" for name in TRUSTED_MERGE_RULE.compared)
    source = materialize(
        min_max_by_key.select(
            *ITEM_KEY, *compared_columns, skip_reason.alias("_obstacle")
        )
    )
    merge_action = (
        when(col(merge.MATCHES) == 0, "insert")
        .when(array_size(merge.DIFFERING) > 0, "update")
        .otherwise("unchanged")
    )
    with_actions = merge.compare_with_target(
        trusted, source, TRUSTED_MERGE_RULE
    ).withColumn(ACTION_COLUMN, coalesce("_obstacle", merge_action))
    changed_columns = when(
        col(ACTION_COLUMN) == "update", array_join(sort_array(merge.DIFFERING), ",")
    )
    return with_actions.select(
        *ITEM_KEY,
        ACTION_COLUMN,
        changed_columns.alias("colunas"),
        col(merge.MATCHES).alias("linhas_alvo"),
    )


def _read_trusted_window(warehouse: Warehouse, run: RunContext) -> DataFrame:
    start = run.window_start.isoformat()
    return warehouse.read(
        TRUSTED, (day for day in warehouse.partitions(TRUSTED) if day >= start)
    )


def _mark_new_orders(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """Set the order marker on the lowest inserted SKU of each new order; existing orders already have one."""
    inserted = changes.where(col(ACTION_COLUMN) == INSERTED)
    first_items = inserted.groupBy("cod_pedido").agg(
        F.min("cod_material").alias("cod_material")
    )
    existing_orders = fact.select("cod_pedido").distinct()
    order_markers = first_items.join(
        existing_orders, "cod_pedido", "left_anti"
    ).withColumn(ORDER_MARKER, lit(1))
    return changes.join(order_markers, list(ITEM_KEY), "left").fillna(0, [ORDER_MARKER])


def _quarantine(
    warehouse: Warehouse, table: Table, rejected: DataFrame, run: RunContext
) -> None:
    warehouse.replace(
        table,
        rejected.withColumn(table.partition_by, lit(run.run_date)),
        [run.run_date],
    )
