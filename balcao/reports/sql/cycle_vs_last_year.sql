-- uses: valid_sales
WITH cycles AS (
    SELECT cod_ciclo, marca_ind AS marca, sum(vlr_venda_pago) AS faturamento,
           count(DISTINCT cod_pedido) AS pedidos, count(DISTINCT dt_venda) AS dias
    FROM valid_sales WHERE regexp_full_match(cod_ciclo, '[0-9]{6}') GROUP BY ALL
)
SELECT c.*, {ratio: c.faturamento / c.dias} AS faturamento_por_dia,
       y.faturamento AS faturamento_ly, y.pedidos AS pedidos_ly,
       {percent: (c.faturamento - y.faturamento) / y.faturamento} AS variacao_pct
FROM cycles c
LEFT JOIN cycles y ON y.marca IS NOT DISTINCT FROM c.marca AND y.cod_ciclo[5:] = c.cod_ciclo[5:]
    AND try_cast(y.cod_ciclo[:4] AS INT) + 1 = try_cast(c.cod_ciclo[:4] AS INT)
