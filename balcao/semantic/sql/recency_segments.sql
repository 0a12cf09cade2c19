-- uses: mart_vendas_cliente
SELECT segmento_recencia, categoria_preferida, count(*) AS clientes, sum(receita_total) AS receita_total,
       sum(pedidos_total)::BIGINT AS pedidos_total,
       {ratio: sum(receita_total) / sum(pedidos_total)} AS ticket_medio
FROM mart_vendas_cliente
WHERE cpf_hash IS NOT NULL
GROUP BY 1, 2
