"""Daily incremental refresh of all twelve warehouse tables from recent raw sales."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from balcao.plans.daily_window import replace_daily_window
from balcao.plans.full_load import BUILD_STAGES, build_derived_table
from balcao.plans.merges import find_candidate_dates, merge_fact, merge_trusted
from balcao.plans.run import REFRESH_STATE, RunContext, resolve_trusted_table
from balcao.session import run_concurrently
from balcao.sources import schemas
from balcao.sources.tables import DAILY_MART, FACT, TRUSTED, Table
from balcao.sources.warehouse import Warehouse


def refresh(
    warehouse: Warehouse,
    raw: DataFrame | None,
    run: RunContext,
    stop_after: Table | None = None,
) -> None:
    """Upsert the lookback window into the trusted and fact tables, overwrite it in the daily mart and rebuild the rest.

    If ``raw`` is None, the trusted table is used as is, so changes made within the window by a catch-up
    or streaming job are propagated downstream.

    Completed tables are checkpointed in the warehouse, and rerunning an interrupted refresh for the same
    date resumes with the remaining tables. Every step is idempotent, so it is safe to resume from any
    point. ``stop_after`` ends the run once the stage containing that table completes.
    """
    run, completed_tables = _plan_resume(warehouse.state(REFRESH_STATE), run)
    candidate_dates = None
    if raw is not None and TRUSTED.name not in completed_tables:
        schemas.check_schema("raw sales", raw.schema, schemas.SALES)
        completed_tables, candidate_dates = [], find_candidate_dates(
            warehouse, TRUSTED, run, raw
        )
    # Fact and trusted rows share date partitions, so reuse the lookup unless streaming may have moved rows.
    fact_dates = (
        candidate_dates if resolve_trusted_table(warehouse) is TRUSTED else None
    )
    incremental_updates = {
        TRUSTED: partial(merge_trusted, warehouse, raw, run, candidate_dates),
        FACT: partial(merge_fact, warehouse, run, fact_dates),
        DAILY_MART: partial(replace_daily_window, warehouse, run),
    }

    def refresh_table(table: Table) -> None:
        if table in incremental_updates:
            incremental_updates[table]()
        else:
            warehouse.write(table, build_derived_table(warehouse, table, run))

    def save_checkpoint() -> None:
        run_dates = {
            "run_date": run.run_date.isoformat(),
            "window_start": run.window_start.isoformat(),
        }
        warehouse.save_state(REFRESH_STATE, {**run_dates, "finished": completed_tables})

    save_checkpoint()
    for stage in BUILD_STAGES if raw is None else ((TRUSTED,), *BUILD_STAGES):
        pending_tables = [
            table for table in stage if table.name not in completed_tables
        ]
        run_concurrently(
            warehouse.spark, (partial(refresh_table, table) for table in pending_tables)
        )
        completed_tables.extend(table.name for table in pending_tables)
        save_checkpoint()
        if stop_after in stage:
            return


def _plan_resume(checkpoint: dict, run: RunContext) -> tuple[RunContext, list[str]]:
    """Return the run context to use and the tables to skip, based on the previous refresh's checkpoint."""
    if not checkpoint or all(
        table.name in checkpoint["finished"] for table in BUILD_STAGES[-1]
    ):
        return run, []
    # An interrupted run may have merged changes into trusted without propagating them, so cover its window too.
    previous_window_start = date.fromisoformat(checkpoint["window_start"])
    is_same_run = (
        checkpoint["run_date"] == run.run_date.isoformat()
        and previous_window_start <= run.window_start
    )
    extended_run = replace(
        run,
        lookback_days=max(
            run.lookback_days, (run.run_date - previous_window_start).days
        ),
    )
    return extended_run, checkpoint["finished"] if is_same_run else []
