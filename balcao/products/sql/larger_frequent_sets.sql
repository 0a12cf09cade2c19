-- The baskets of each frequent set that is one SKU larger than those in `frequent_sets`.
-- uses: basket_members, frequent_sets
SELECT *
FROM (
    SELECT s.cod_pedido, m.sku, s.combo * m.combo AS combo, s.cestas, list_append(s.codigos, m.sku) AS codigos
    FROM frequent_sets s JOIN basket_members m ON m.cod_pedido = s.cod_pedido AND m.sku > s.sku
)
QUALIFY count(*) OVER (PARTITION BY codigos) >= greatest(5, cestas / 1000)
