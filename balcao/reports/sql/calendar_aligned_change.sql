-- uses: valid_sales
WITH months AS (
    SELECT cod_material, date_trunc('month', dt_venda) AS mes, sum(vlr_venda_pago) AS f
    FROM valid_sales WHERE cod_material IS NOT NULL GROUP BY ALL
)
SELECT m.cod_material, strftime(m.mes, '%Y-%m') AS ano_mes, m.f AS faturamento,
       p.f AS faturamento_mes_anterior, y.f AS faturamento_ano_anterior,
       {percent: (m.f - p.f) / p.f} AS variacao_mom_pct, {percent: (m.f - y.f) / y.f} AS variacao_yoy_pct
FROM months m
LEFT JOIN months p ON p.cod_material = m.cod_material AND p.mes = m.mes - INTERVAL 1 MONTH
LEFT JOIN months y ON y.cod_material = m.cod_material AND y.mes = m.mes - INTERVAL 1 YEAR
