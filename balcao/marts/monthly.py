"""Monthly sales mart by brand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from balcao.functions.numeric import percent, percent_change, ratio, tally, total
from balcao.functions.periods import MONTH_FLAGS, YEAR_FLAGS
from balcao.operators.series import lag_by_rows, share_of_total
from balcao.sources.tables import MONTHLY_MART

MONTH_COLUMNS = ("ano_mes", "ano", "mes", "nome_mes", "trimestre")

# Each entry is (metric, lag offset in rows, lagged value column, percent change column).
COMPARISONS = (
    ("faturamento", 1, "faturamento_mes_anterior", "variacao_mom_pct"),
    ("pedidos", 1, "pedidos_mes_anterior", "variacao_pedidos_mom_pct"),
    ("faturamento", 12, "faturamento_ano_anterior", "variacao_yoy_pct"),
    ("pedidos", 12, "pedidos_yoy_anterior", "variacao_pedidos_yoy_pct"),
)


def build_monthly_mart(daily_sales: DataFrame, by_campaign: bool = False) -> DataFrame:
    """Roll up the daily mart by month and brand, and also by campaign name if ``by_campaign`` is set.

    Counts are sums of daily counts, so an order is counted once for each daily row it contributes to.
    """
    campaign_cols = ["des_ciclo"] if by_campaign else []
    flag_cols = [*MONTH_FLAGS, *YEAR_FLAGS]
    monthly_sales = daily_sales.groupBy(
        *MONTH_COLUMNS, *flag_cols, *campaign_cols, "marca"
    ).agg(
        *(
            total(name).alias(name)
            for name in ("faturamento", "receita_bruta", "desconto_total")
        ),
        *(
            tally(name).alias(name)
            for name in ("pedidos", "clientes_distintos", "pedidos_cancelados")
        ),
    )
    ratio_exprs = {
        "ticket_medio": ratio("faturamento", "pedidos"),
        "desconto_medio_pct": percent("desconto_total", "receita_bruta"),
    }
    mart = with_changes_and_share(
        monthly_sales.fillna(0, flag_cols).withColumns(ratio_exprs),
        ["ano_mes", *campaign_cols],
    )
    remaining_cols = [
        name for name in MONTHLY_MART.columns if name not in MONTH_COLUMNS
    ]
    return mart.select(*MONTH_COLUMNS, *campaign_cols, *remaining_cols)


def with_changes_and_share(
    monthly_sales: DataFrame, order_by: Sequence[str] = ("ano_mes",)
) -> DataFrame:
    """Add each brand's monthly revenue share and its MoM and YoY changes in revenue and, if present, orders.

    Changes use lags of 1 and 12 rows per brand. These match the previous month and year only if the
    series has no gaps and is not split by campaign.
    """
    comparisons = [
        comparison
        for comparison in COMPARISONS
        if comparison[0] in monthly_sales.columns
    ]
    lag_exprs = {
        lag_col: lag_by_rows(metric, ["marca"], order_by, offset)
        for metric, offset, lag_col, _ in comparisons
    }
    change_exprs = {
        change_col: percent_change(metric, lag_col)
        for metric, _, lag_col, change_col in comparisons
    }
    brand_share = share_of_total("faturamento", ["ano_mes"])
    return monthly_sales.withColumns(lag_exprs).withColumns(
        {**change_exprs, "share_marca_pct": brand_share}
    )
