-- uses: valid_sales
WITH months AS (
    SELECT strftime(m, '%Y-%m') AS ano_mes,
           (SELECT ifnull(sum(vlr_venda_pago), 0) FROM valid_sales WHERE date_trunc('month', dt_venda) = m) AS f
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) AS span(m)
)
SELECT ano_mes, f AS faturamento, sum(f) OVER w AS faturamento_acumulado,
       {percent: (f - lag(f) OVER w) / lag(f) OVER w} AS variacao_mom_pct,
       {percent: (f - first(f) OVER w) / first(f) OVER w} AS variacao_acumulada_pct
FROM months
WINDOW w AS (ORDER BY ano_mes)
