"""Entry points that run metric queries on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from balcao.defaults import LOAD_DATE
from balcao.marts.daily import DAILY_METRICS, daily_mart
from balcao.marts.queries import mart_vendas_cliente, mart_vendas_mensais
from balcao.model.queries import build_sales_star
from balcao.model.rules import filter_not_null
from balcao.operators.frames import union_by_name
from balcao.operators.series import share_of_total
from balcao.plans.queries import build_loaded_warehouse
from balcao.semantic.dictionary import CUSTOMER, DAILY, MONTHLY, ROW_COUNT
from balcao.semantic.measure import Question, route_question, aggregate_from_mart
from balcao.semantic.requests import answer_requests
from balcao.sources import raw

WEEKLY_QUESTION = Question(
    metrics=(
        "faturamento",
        "receita_bruta",
        "desconto_total",
        "pedidos",
        "pedidos_cancelados",
        "desconto_medio_pct",
        "taxa_cancelamento_pct",
        "media_ticket",
        "media_taxa_cancelamento",
    ),
    by=("ano_semana", "canal_agrupado", "regiao"),
)
QUARTERLY_QUESTION = Question(
    metrics=(
        ROW_COUNT,
        "faturamento",
        "desconto_total",
        "pedidos",
        "pedidos_cancelados",
        "ticket_medio",
        "taxa_cancelamento_pct",
    ),
    by=("ano", "trimestre", "marca"),
)
SEGMENT_QUESTION = Question(
    metrics=(ROW_COUNT, "receita_total", "pedidos_total", "ticket_medio"),
    by=("segmento_recencia", "categoria_preferida"),
)

# The most common sales team questions. None specifies a source table.
GUIDED_QUESTIONS = (
    Question(
        ("faturamento", "pedidos", "ticket_medio"),
        by=("dt_venda",),
        where={"canal_agrupado": "Site"},
    ),
    Question(
        ("share_apresentacao_pct",),
        by=("cod_material", "apresentacao_combo"),
        where={"cod_ciclo": "202201"},
    ),
    Question(
        ("ticket_medio",), by=("categoria",), where={"regiao": "NORDESTE", "mes": 12}
    ),
    Question(
        ("share_marca_pct", *MONTHLY.changes), by=("marca",), where={"flg_mes_atual": 1}
    ),
    Question(("faturamento",), by=("des_cupom", "canal_semantico")),
    Question(
        ("faturamento",), by=("cpf_hash",), where={"categoria_preferida": "CAT-1"}
    ),
    Question(("ticket_medio",), by=("regiao", "estado")),
)


def guided_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``GUIDED_QUESTIONS`` after a full load. Return one row per question, metric and group, with its source table."""
    warehouse = build_loaded_warehouse(spark, data_dir)
    results = []
    for question_id, question in enumerate(GUIDED_QUESTIONS, start=1):
        group_cols = {
            f"grupo_{i}": col(name).cast("string")
            for i, name in enumerate(question.by, start=1)
        }
        for table, df in route_question(warehouse, question).items():
            value_cols = {
                name: col(name).cast("double")
                for name in question.metrics
                if name in df.columns
            }
            unpivoted = df.withColumns(group_cols | value_cols).unpivot(
                list(group_cols), list(value_cols), "metrica", "valor"
            )
            results.append(
                unpivoted.withColumns(
                    {"pergunta": lit(question_id), "tabela": lit(table.name)}
                )
            )
    return union_by_name(results).select(
        "pergunta", "metrica", "grupo_1", "grupo_2", "tabela", "valor"
    )


def metric_requests(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Evaluate the metric requests table in ``data_dir``, rejecting requests with unknown or disallowed names."""
    return answer_requests(
        build_sales_star(spark, data_dir, run_date),
        raw.METRIC_REQUESTS.load(spark, data_dir),
    )


def measure_weekly(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Roll up the daily mart by ISO week, channel group and region, with recomputed ratios and unweighted means."""
    metrics = [name for name in DAILY_METRICS if name != "clientes_distintos"]
    return aggregate_from_mart(
        daily_mart(build_sales_star(spark, data_dir, run_date), metrics),
        DAILY,
        WEEKLY_QUESTION,
    )


def measure_quarterly(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Roll up the monthly mart by quarter and brand, recomputing average order value, cancellation rate and share."""
    quarterly = aggregate_from_mart(
        mart_vendas_mensais(spark, data_dir, run_date), MONTHLY, QUARTERLY_QUESTION
    )
    share = share_of_total("faturamento", ["ano", "trimestre"])
    return quarterly.withColumnRenamed(ROW_COUNT, "meses").withColumn(
        "share_marca_pct", share
    )


def recency_segments(
    spark: SparkSession, data_dir: str, run_date: date = LOAD_DATE
) -> DataFrame:
    """Aggregate identified customers and their spend by recency segment and favourite category, for campaign sizing."""
    customers = filter_not_null(
        mart_vendas_cliente(spark, data_dir, run_date), "cpf_hash"
    )
    return aggregate_from_mart(customers, CUSTOMER, SEGMENT_QUESTION).withColumnRenamed(
        ROW_COUNT, "clientes"
    )
