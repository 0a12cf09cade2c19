-- uses: mart_vendas_diarias
SELECT *, {percent: (faturamento_ontem - faturamento_ly) / faturamento_ly} AS variacao_faturamento_pct,
       {percent: (pedidos_ontem - pedidos_ly) / pedidos_ly} AS variacao_pedidos_pct
FROM (
    SELECT ['marca', 'categoria', 'total'][grouping(marca, categoria)] AS nivel,
           coalesce(marca, categoria) AS valor,
           ifnull(sum(flg_ontem * faturamento), 0) AS faturamento_ontem,
           ifnull(sum(flg_ly_ontem * faturamento), 0) AS faturamento_ly,
           ifnull(sum(flg_ontem * pedidos), 0)::BIGINT AS pedidos_ontem,
           ifnull(sum(flg_ly_ontem * pedidos), 0)::BIGINT AS pedidos_ly
    FROM mart_vendas_diarias
    WHERE canal_agrupado = 'Site' AND flg_ontem + flg_ly_ontem > 0
    GROUP BY GROUPING SETS ((marca), (categoria), ())
)
