-- uses: basket_members
WITH members AS (SELECT *, count(*) OVER (PARTITION BY sku) AS n FROM basket_members)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS pedidos, a.n AS pedidos_a, b.n AS pedidos_b,
       pedidos / a.n AS confianca_a_b, pedidos / b.n AS confianca_b_a, pedidos * a.cestas / (a.n * b.n) AS lift
FROM members a JOIN members b ON a.cod_pedido = b.cod_pedido AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.n, b.n, a.cestas
HAVING pedidos >= 3
