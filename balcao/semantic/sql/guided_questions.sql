-- uses: star_join, mart_vendas_diarias, mart_vendas_mensais, mart_vendas_cliente, mart_vendas_produto
-- uses: mart_vendas_cupom
WITH asked_items(pergunta, grupo_1, grupo_2) AS (
    SELECT 1, dt_venda::VARCHAR, NULL, * FROM star_join WHERE canal_agrupado = 'Site'
    UNION ALL SELECT 3, categoria, NULL, * FROM star_join WHERE regiao = 'NORDESTE' AND mes = 12
    UNION ALL SELECT 7, regiao, estado, * FROM star_join
),
tickets AS (
    SELECT pergunta, grupo_1, grupo_2, sum(receita_liquida) AS receita,
           count(DISTINCT cod_pedido) FILTER (flg_valido = 1) AS pedidos
    FROM asked_items GROUP BY ALL
),
forms AS (
    SELECT cod_material, apresentacao_combo, sum(receita_liquida) AS receita,
           sum(sum(receita_liquida)) OVER (PARTITION BY cod_material) AS do_sku
    FROM mart_vendas_produto WHERE cod_ciclo = '202201' GROUP BY 1, 2
)
SELECT pergunta, 'ticket_medio' AS metrica, grupo_1, grupo_2, 'fato_vendas' AS tabela,
       {ratio: receita / pedidos} AS valor
FROM tickets
UNION ALL
SELECT 1, unnest(['faturamento', 'pedidos']), dt_venda::VARCHAR, NULL, 'mart_vendas_diarias',
       unnest([sum(faturamento)::DOUBLE, sum(pedidos)::DOUBLE])
FROM mart_vendas_diarias WHERE canal_agrupado = 'Site' GROUP BY dt_venda
UNION ALL
SELECT 2, 'share_apresentacao_pct', cod_material, apresentacao_combo, 'mart_vendas_produto', {percent: receita / do_sku}
FROM forms
UNION ALL
SELECT 4, metrica, marca, NULL, 'mart_vendas_mensais', valor
FROM mart_vendas_mensais UNPIVOT INCLUDE NULLS (valor FOR metrica IN (COLUMNS('^share_|^variacao_')))
WHERE flg_mes_atual = 1
UNION ALL
SELECT 5, 'faturamento', des_cupom, canal_semantico, 'mart_vendas_cupom', sum(receita_liquida)::DOUBLE
FROM mart_vendas_cupom GROUP BY des_cupom, canal_semantico
UNION ALL
SELECT 6, 'faturamento', cpf_hash, NULL, 'mart_vendas_cliente', receita_total::DOUBLE
FROM mart_vendas_cliente WHERE categoria_preferida = 'CAT-1'
