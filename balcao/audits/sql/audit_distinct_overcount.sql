-- uses: mart_vendas_mensais, star_join
SELECT m.ano_mes, m.marca, m.pedidos AS pedidos_mart, pedidos_exatos,
       m.clientes_distintos AS clientes_mart, clientes_exatos,
       {percent: (pedidos_mart - pedidos_exatos) / pedidos_exatos} AS excesso_pedidos_pct,
       {percent: (clientes_mart - clientes_exatos) / clientes_exatos} AS excesso_clientes_pct
FROM mart_vendas_mensais m
JOIN (
    SELECT ano_mes, marca, count(DISTINCT cod_pedido) AS pedidos_exatos, count(DISTINCT cpf_hash) AS clientes_exatos
    FROM star_join GROUP BY ALL
) e ON e.ano_mes IS NOT DISTINCT FROM m.ano_mes AND e.marca IS NOT DISTINCT FROM m.marca
