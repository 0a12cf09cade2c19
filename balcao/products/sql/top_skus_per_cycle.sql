-- uses: valid_sales
SELECT cod_ciclo, estado, row_number() OVER (market ORDER BY receita DESC, cod_material)::INT AS posicao,
       cod_material, receita, pedidos, {percent: receita / sum(receita) OVER market} AS share_pct
FROM (
    SELECT cod_ciclo, uf AS estado, cod_material, sum(vlr_venda_pago) AS receita,
           count(DISTINCT cod_pedido) AS pedidos
    FROM valid_sales WHERE cod_ciclo IS NOT NULL AND uf IS NOT NULL AND cod_material IS NOT NULL GROUP BY ALL
)
WINDOW market AS (PARTITION BY cod_ciclo, estado)
QUALIFY posicao <= 10
