-- uses: mart_vendas_mensais
SELECT *, {ratio: faturamento / pedidos} AS ticket_medio,
       {percent: pedidos_cancelados / pedidos} AS taxa_cancelamento_pct,
       {percent: faturamento / sum(faturamento) OVER (PARTITION BY ano, trimestre)} AS share_marca_pct
FROM (
    SELECT ano, trimestre, marca, count(*) AS meses, sum(faturamento) AS faturamento,
           sum(desconto_total) AS desconto_total, sum(pedidos)::BIGINT AS pedidos,
           sum(pedidos_cancelados)::BIGINT AS pedidos_cancelados
    FROM mart_vendas_mensais GROUP BY 1, 2, 3
)
