-- uses: valid_sales
WITH sold AS (
    SELECT marca_ind AS marca, dt_venda, sum(vlr_venda_pago) AS f
    FROM valid_sales WHERE year(dt_venda) IN (2022, 2023) GROUP BY ALL
),
grid AS (SELECT marca, DATE '2022-01-01' + unnest(range(730))::INT AS d FROM (SELECT DISTINCT marca FROM sold)),
running AS (
    SELECT g.marca, d, ifnull(sum(f) FILTER (dt_venda = d), 0) AS dia,
           ifnull(sum(f) FILTER (month(dt_venda) = month(d)), 0) AS mes, ifnull(sum(f), 0) AS ano
    FROM grid g
    LEFT JOIN sold s ON s.marca IS NOT DISTINCT FROM g.marca AND year(dt_venda) = year(d) AND dt_venda <= d
    GROUP BY 1, 2
)
SELECT r.marca, r.d AS dt_venda, r.dia AS faturamento, r.mes AS acumulado_mes, r.ano AS acumulado_ano,
       y.mes AS acumulado_mes_ly, y.ano AS acumulado_ano_ly,
       {percent: (r.ano - y.ano) / y.ano} AS variacao_ano_pct
FROM running r JOIN running y ON y.marca IS NOT DISTINCT FROM r.marca AND y.d = r.d - INTERVAL 1 YEAR
