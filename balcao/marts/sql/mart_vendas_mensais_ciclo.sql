-- uses: campaign_month_totals
WITH numbered AS (
    SELECT *, rank() OVER (PARTITION BY marca ORDER BY ano_mes NULLS FIRST, des_ciclo NULLS FIRST) AS n,
           sum(faturamento) OVER (PARTITION BY ano_mes) AS do_mes
    FROM campaign_month_totals
)
SELECT m.* EXCLUDE (n, do_mes),
       {ratio: m.faturamento / m.pedidos} AS ticket_medio,
       {percent: m.desconto_total / m.receita_bruta} AS desconto_medio_pct,
       p.faturamento AS faturamento_mes_anterior,
       {percent: (m.faturamento - p.faturamento) / p.faturamento} AS variacao_mom_pct,
       p.pedidos AS pedidos_mes_anterior,
       {percent: (m.pedidos - p.pedidos) / p.pedidos} AS variacao_pedidos_mom_pct,
       y.faturamento AS faturamento_ano_anterior,
       {percent: (m.faturamento - y.faturamento) / y.faturamento} AS variacao_yoy_pct,
       y.pedidos AS pedidos_yoy_anterior,
       {percent: (m.pedidos - y.pedidos) / y.pedidos} AS variacao_pedidos_yoy_pct,
       {percent: m.faturamento / m.do_mes} AS share_marca_pct
FROM numbered m
LEFT JOIN numbered p ON p.marca IS NOT DISTINCT FROM m.marca AND p.n = m.n - 1
LEFT JOIN numbered y ON y.marca IS NOT DISTINCT FROM m.marca AND y.n = m.n - 12
