-- uses: valid_sales
WITH skus AS (
    SELECT marca_ind AS marca, cod_material, sum(vlr_venda_pago) AS receita
    FROM valid_sales WHERE cod_material IS NOT NULL GROUP BY ALL HAVING receita > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS n, sum(receita) OVER best AS ate_aqui,
           sum(receita) OVER (PARTITION BY marca) AS da_marca
    FROM skus WINDOW best AS (PARTITION BY marca ORDER BY receita DESC, cod_material)
)
SELECT marca, cod_material, receita, n::INT AS posicao, 100 * ate_aqui / da_marca AS share_acumulado_pct,
       if(ate_aqui - receita < 0.80 * da_marca, 'A', if(ate_aqui - receita < 0.95 * da_marca, 'B', 'C')) AS classe
FROM ranked
