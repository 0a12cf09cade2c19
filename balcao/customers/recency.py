"""Customer migration between recency segments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from balcao.functions.columns import flag
from balcao.functions.numeric import tally, total, unrounded_percent
from balcao.functions.periods import Period
from balcao.model.rules import (
    ACTIVE_DAYS,
    AT_RISK_DAYS,
    recency_segment,
    filter_valid_sales,
)
from balcao.operators.frames import union_by_name
from balcao.operators.series import cumulative_sum, build_date_spine

NO_PURCHASE = "Sem compra"


def compute_segment_migration(
    trusted: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count customers by their segments on two dates and sum their revenue between those dates."""
    on_or_before_start = col("dt_venda") <= start_date
    customers = (
        filter_valid_sales(trusted, "cpf_hash")
        .where(col("dt_venda") <= end_date)
        .groupBy("cpf_hash")
        .agg(
            datediff(
                lit(start_date), F.max(when(on_or_before_start, col("dt_venda")))
            ).alias("dias_antes"),
            datediff(lit(end_date), F.max("dt_venda")).alias("dias_depois"),
            total("vlr_venda_pago", ~on_or_before_start).alias("receita"),
        )
    )
    transitions = customers.groupBy(
        coalesce(recency_segment("dias_antes"), lit(NO_PURCHASE)).alias(
            "segmento_antes"
        ),
        recency_segment("dias_depois").alias("segmento_depois"),
    ).agg(count("*").alias("clientes"), total("receita").alias("receita"))
    source_segment_size = F.sum("clientes").over(Window.partitionBy("segmento_antes"))
    return transitions.withColumn(
        "share_pct", unrounded_percent("clientes", source_segment_size)
    )


def compute_daily_customer_base(trusted: DataFrame, period: Period) -> DataFrame:
    """Compute exact daily counts of new, active, at-risk and inactive customers for the period.

    Segment sizes are cumulative sums of transitions, which avoids exploding each customer into one row
    per day. Each purchase date yields at most three transitions; the last two (to at-risk and to
    inactive) apply only if the customer has not purchased again by then.
    """
    sale_date = col("dt_venda")
    purchases = (
        filter_valid_sales(trusted, "cpf_hash")
        .where(sale_date <= period.last)
        .select("cpf_hash", "dt_venda")
        .distinct()
    )
    customer_window = Window.partitionBy("cpf_hash").orderBy("dt_venda")
    purchase_gaps = purchases.select(
        sale_date,
        datediff(sale_date, lag(sale_date).over(customer_window)).alias("desde"),
        datediff(lead(sale_date).over(customer_window), sale_date).alias("ate"),
    )
    previous_day_recency = col("desde") - 1
    previous_segment = (
        when(previous_day_recency.isNull(), "novos")
        .when(previous_day_recency <= ACTIVE_DAYS, "ativos")
        .when(previous_day_recency <= AT_RISK_DAYS, "em_risco")
        .otherwise("inativos")
    )
    transition_rules = [
        (0, previous_segment, "ativos"),
        (ACTIVE_DAYS + 1, lit("ativos"), "em_risco"),
        (AT_RISK_DAYS + 1, lit("em_risco"), "inativos"),
    ]
    candidate_transitions = array(
        *(
            struct(
                lit(offset).alias("apos"), source.alias("de"), lit(target).alias("para")
            )
            for offset, source, target in transition_rules
        )
    )
    transitions = (
        purchase_gaps.select(sale_date, "ate", inline(candidate_transitions))
        .where(col("ate").isNull() | (col("apos") < col("ate")))
        .select(date_add(sale_date, "apos").alias("dt_referencia"), "de", "para")
    )
    segments = ("ativos", "em_risco", "inativos")
    net_changes = (
        tally(flag(col("para") == name) - flag(col("de") == name)).alias(name)
        for name in segments
    )
    daily_changes = (
        union_by_name(
            [
                transitions,
                build_date_spine(trusted.sparkSession, period, "dt_referencia"),
            ]
        )
        .groupBy("dt_referencia")
        .agg(count_if(col("de") == "novos").alias("novos"), *net_changes)
    )
    segment_sizes = daily_changes.withColumns(
        {name: cumulative_sum(name, [], "dt_referencia") for name in segments}
    )
    return segment_sizes.where(period.holds("dt_referencia"))
