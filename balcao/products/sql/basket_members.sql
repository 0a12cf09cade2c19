-- uses: keyed_sales
SELECT cod_pedido, cod_material AS sku, max(flg_combo) AS combo, count(DISTINCT cod_pedido) OVER () AS cestas
FROM keyed_sales
WHERE flg_valido = 1 AND cod_pedido IS NOT NULL AND cod_material IS NOT NULL
GROUP BY 1, 2
