-- uses: fato_vendas
SELECT if(grouping(cod_material) = 1, 'total', 'sku') AS nivel, cod_material, count(*) AS itens,
       count(*) FILTER (quantidade_pedidos = 1) AS pedidos_marcador,
       count(DISTINCT cod_pedido) AS pedidos_distintos
FROM fato_vendas
GROUP BY ROLLUP (cod_material)
