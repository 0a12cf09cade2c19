"""Compare the batched catch-up with a reference implementation that merges one day at a time."""

from collections import Counter
from datetime import date, timedelta

import pytest

from balcao.defaults import LOAD_DATE
from balcao.model.trusted import clean_events, clean_sales
from balcao.plans.catch_up import catch_up, get_last_applied_delivery_date
from balcao.plans.full_load import full_load
from balcao.plans.merges import TRUSTED_MERGE_RULE
from balcao.plans.run import RunContext
from balcao.sources import raw, schemas
from balcao.sources.tables import REJECTED_EVENTS, TRUSTED
from tests.support import make_change_event, make_df, item, collect_sorted_rows


def collect_dicts(df) -> list[dict]:
    return [dict(zip(df.columns, row, strict=True)) for row in collect_sorted_rows(df)]


def simulate_daily_merges(target_rows: list[dict], events: list[dict]) -> Counter:
    def merge_key(row: dict) -> tuple:
        return row["cod_pedido"], row["cod_material"]

    sorted_events = sorted(
        events, key=lambda event: (event["ts_evento"], event["id_evento"])
    )
    for day in sorted({event["dt_carga"] for event in events}):
        latest = {
            merge_key(event): event
            for event in sorted_events
            if event["dt_carga"] <= day and None not in merge_key(event)
        }
        for source in latest.values():
            if source["dt_venda"] is None or source["dt_venda"] < day - timedelta(
                days=14
            ):
                continue
            matches = [
                row for row in target_rows if merge_key(row) == merge_key(source)
            ]
            if not matches:
                target_rows.append(dict(source))
            for row in matches:
                if any(
                    row[name] != source[name] for name in TRUSTED_MERGE_RULE.compared
                ):
                    row.update(
                        {name: source[name] for name in TRUSTED_MERGE_RULE.updated}
                    )
    return Counter(tuple(row[name] for name in TRUSTED.columns) for row in target_rows)


@pytest.mark.parametrize("stops", [[], [1, 3]], ids=["at once", "resumed"])
def test_catch_up_matches_daily_merges(spark, warehouse, awkward_dir, stops):
    sales = raw.SALES.load(spark, awkward_dir)
    feed = raw.FEED.load(spark, awkward_dir)
    full_load(warehouse, sales, RunContext(LOAD_DATE), only=[TRUSTED])
    for day in stops:
        catch_up(warehouse, feed, through=date(2024, 1, day))
        assert get_last_applied_delivery_date(warehouse) == date(2024, 1, day)
    catch_up(warehouse, feed)
    expected = simulate_daily_merges(
        collect_dicts(clean_sales(sales)), collect_dicts(clean_events(feed))
    )
    assert (
        Counter(collect_sorted_rows(warehouse.read(TRUSTED), *TRUSTED.columns))
        == expected
    )

    # A crash just before the checkpoint is saved replays the same days, so catch-up must be idempotent.
    rejected = collect_sorted_rows(warehouse.read(REJECTED_EVENTS))
    warehouse.save_state("catch_up", {})
    catch_up(warehouse, feed)
    assert (
        Counter(collect_sorted_rows(warehouse.read(TRUSTED), *TRUSTED.columns))
        == expected
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_EVENTS)) == rejected
    assert {row[-1] for row in rejected} == {
        "null_key",
        "no_sale_date",
        "outside_window",
    }


def test_reverted_change_still_updates_customer(spark, warehouse):
    full_load(
        warehouse, make_df(spark, [item()]), RunContext(LOAD_DATE), only=[TRUSTED]
    )
    feed = [
        make_change_event(
            1, "2024-01-01 08:00:00", "2024-01-01", vlr_venda_pago=5, cpf_hash="bb"
        ),
        make_change_event(2, "2024-01-02 08:00:00", "2024-01-02", cpf_hash="cc"),
        make_change_event(3, "2024-01-03 08:00:00", "2024-01-03", cpf_hash="dd"),
    ]
    catch_up(warehouse, make_df(spark, feed, schemas.FEED))
    assert collect_sorted_rows(
        warehouse.read(TRUSTED), "vlr_venda_pago", "cpf_hash"
    ) == [(10, "cc")]

    full_load(
        warehouse, make_df(spark, [item()]), RunContext(LOAD_DATE), only=[TRUSTED]
    )
    assert get_last_applied_delivery_date(warehouse) is None
