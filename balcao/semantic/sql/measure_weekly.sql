-- uses: mart_vendas_diarias
SELECT ano_semana, canal_agrupado, regiao, sum(faturamento) AS faturamento,
       sum(receita_bruta) AS receita_bruta, sum(desconto_total) AS desconto_total,
       sum(pedidos)::BIGINT AS pedidos, sum(pedidos_cancelados)::BIGINT AS pedidos_cancelados,
       {percent: sum(desconto_total) / sum(receita_bruta)} AS desconto_medio_pct,
       {percent: sum(pedidos_cancelados) / sum(pedidos)} AS taxa_cancelamento_pct,
       avg(ticket_medio) AS media_ticket, avg(taxa_cancelamento_pct) AS media_taxa_cancelamento
FROM mart_vendas_diarias
GROUP BY 1, 2, 3
