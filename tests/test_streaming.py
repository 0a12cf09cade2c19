"""Arrival order, micro-batch boundaries, redelivery, restarts and replays must not change a stream's output."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from balcao.defaults import LOAD_DATE
from balcao.expected import build_expected_sql
from balcao.plans.full_load import full_load
from balcao.plans.merges import merge_trusted
from balcao.plans.run import RunContext
from balcao.sources import raw, schemas, tables
from balcao.sources.feed import stream_feed
from balcao.streaming.customers import (
    current_customers,
    keep_customers_current,
    seed_customers,
)
from balcao.streaming.event_log import keep_event_log
from balcao.streaming.hourly import keep_hourly_monitor
from balcao.streaming.invoices import compute_invoice_status, keep_item_milestones
from balcao.streaming.revenue import keep_revenue_current
from balcao.streaming.trusted import keep_trusted_current
from tests.support import (
    assert_same_rows,
    make_change_event,
    make_df,
    item,
    run_sql,
    make_trusted_df,
    collect_sorted_rows,
    write_table,
)

JOBS = {
    "stream_trusted_append": (
        keep_event_log,
        lambda warehouse: warehouse.read(tables.EVENT_LOG),
    ),
    "stream_merge_trusted": (
        keep_trusted_current,
        lambda warehouse: warehouse.read(tables.STREAMED_TRUSTED),
    ),
    "stream_daily_revenue": (
        keep_revenue_current,
        lambda warehouse: warehouse.read(tables.LIVE_REVENUE),
    ),
    "stream_hourly_orders": (
        keep_hourly_monitor,
        lambda warehouse: warehouse.read(tables.LIVE_HOURS),
    ),
    "stream_invoice_delay": (
        keep_item_milestones,
        lambda warehouse: compute_invoice_status(
            warehouse.read(tables.LIVE_MILESTONES)
        ),
    ),
    "stream_dim_cliente": (keep_customers_current, current_customers),
}


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    last_commit = max(Path(warehouse.root).glob("_checkpoints/*/commits/[0-9]*"))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_redelivered_and_replayed_events(
    spark, warehouse, awkward_dir, tmp_path, name
):
    job, read_result = JOBS[name]
    if job in (keep_trusted_current, keep_customers_current):
        full_load(
            warehouse,
            raw.SALES.load(spark, awkward_dir),
            RunContext(LOAD_DATE),
            only=[tables.TRUSTED],
        )
        seed_customers(warehouse.read(tables.TRUSTED), warehouse)
    events = pq.read_table(raw.FEED.path(awkward_dir))
    shuffled_indices = random.Random(2).sample(range(events.num_rows), events.num_rows)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    pq.write_table(events.take(shuffled_indices[0::3]), landing_dir / "first.parquet")
    pq.write_table(events.take(shuffled_indices[1::3]), landing_dir / "second.parquet")
    job(
        stream_feed(spark, str(landing_dir), files_per_batch=1), warehouse
    ).awaitTermination()
    delete_last_checkpoint_commit(warehouse)
    pq.write_table(
        events.take(shuffled_indices[2::3] + shuffled_indices[:90]),
        landing_dir / "third.parquet",
    )
    restarted_query = job(
        stream_feed(spark, str(landing_dir), files_per_batch=1), warehouse
    )
    restarted_query.awaitTermination()

    assert [progress.batchId for progress in restarted_query.recentProgress] == [1, 2]
    expected = run_sql(build_expected_sql(name), awkward_dir)
    assert_same_rows(read_result(warehouse).select(*expected.column_names), expected)


def test_live_revenue_drops_date_when_its_only_item_changes_date(
    spark, warehouse, tmp_path
):
    for event_id, sale_date in enumerate(["2024-01-01", "2024-01-02"]):
        event = make_change_event(
            event_id, "2024-01-02 08:00:00", "2024-01-02", dt_venda=sale_date
        )
        write_table(tmp_path / "landing" / f"{event_id}.parquet", [event], schemas.FEED)
        keep_revenue_current(
            stream_feed(spark, str(tmp_path / "landing")), warehouse
        ).awaitTermination()
        assert [
            str(day)
            for (day,) in collect_sorted_rows(
                warehouse.read(tables.LIVE_REVENUE), "dt_venda"
            )
        ] == [sale_date]


def test_customer_stream_appends_then_compacts(spark, warehouse, tmp_path):
    seed_customers(make_trusted_df(spark, [item()]), warehouse)
    for event_id, (state, expected_row_count) in enumerate(
        [("BA", 2), ("SC", 1)], start=1
    ):
        event = make_change_event(
            event_id,
            "2024-01-02 08:00:00",
            "2024-01-02",
            dt_venda=f"2024-01-0{event_id}",
            uf=state,
        )
        write_table(tmp_path / "landing" / f"{event_id}.parquet", [event], schemas.FEED)
        feed_df = stream_feed(spark, str(tmp_path / "landing"))
        keep_customers_current(
            feed_df, warehouse, batches_per_compaction=2
        ).awaitTermination()
        assert collect_sorted_rows(current_customers(warehouse), "estado") == [(state,)]
        assert warehouse.read(tables.LIVE_CUSTOMERS).count() == expected_row_count


def test_stream_ignores_stale_event_after_batch_merge_of_other_rows(
    spark, warehouse, tmp_path
):
    def process_event(event_id: int, amount_paid: int) -> None:
        event = make_change_event(
            event_id, "2024-01-01 08:00:00", "2024-01-01", vlr_venda_pago=amount_paid
        )
        write_table(tmp_path / "landing" / f"{event_id}.parquet", [event], schemas.FEED)
        keep_trusted_current(
            stream_feed(spark, str(tmp_path / "landing")), warehouse
        ).awaitTermination()

    full_load(
        warehouse,
        make_df(spark, [item()]),
        RunContext(LOAD_DATE),
        only=[tables.TRUSTED],
    )
    process_event(2, amount_paid=20)
    merge_trusted(
        warehouse, make_df(spark, [item(cod_pedido="PED-2")]), RunContext(LOAD_DATE)
    )
    process_event(1, amount_paid=15)
    assert collect_sorted_rows(
        warehouse.read(tables.TRUSTED), "cod_pedido", "vlr_venda_pago"
    ) == [("PED-1", 20), ("PED-2", 10)]
