-- uses: fato_vendas, dim_tempo, dim_produto
WITH totals AS (
    SELECT f.cod_material, f.cod_material_pai, marca, categoria, f.cod_ciclo, t.des_ciclo, ano_mes,
           if(flg_combo = 1, 'COMBO', 'INDIVIDUAL') AS apresentacao_combo,
           count(DISTINCT cod_pedido) AS pedidos, count(*) AS itens_vendidos,
           sum(receita_liquida) AS receita_liquida, sum(desconto) AS desconto_total
    FROM fato_vendas f LEFT JOIN dim_tempo t USING (id_tempo) LEFT JOIN dim_produto USING (id_produto)
    WHERE flg_valido = 1
    GROUP BY ALL
)
SELECT *, {ratio: receita_liquida / pedidos} AS ticket_medio,
       {percent: receita_liquida / sum(receita_liquida) OVER sku_cycle} AS share_apresentacao_pct
FROM totals
WINDOW sku_cycle AS (PARTITION BY cod_material, cod_ciclo)
