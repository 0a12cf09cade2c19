-- uses: trusted_vendas, dim_tempo, dim_produto, dim_cliente, dim_canal, dim_geografia, fato_vendas
-- uses: mart_vendas_diarias, mart_vendas_mensais, mart_vendas_cliente, mart_vendas_produto, mart_vendas_cupom
SELECT 'trusted_vendas' AS tabela, 'trusted' AS camada, count(*) AS linhas,
       ifnull(sum(flg_valido * vlr_venda_pago), 0) AS receita FROM trusted_vendas
UNION ALL SELECT 'dim_tempo', 'semantic', count(*), NULL FROM dim_tempo
UNION ALL SELECT 'dim_produto', 'semantic', count(*), NULL FROM dim_produto
UNION ALL SELECT 'dim_cliente', 'semantic', count(*), NULL FROM dim_cliente
UNION ALL SELECT 'dim_canal', 'semantic', count(*), NULL FROM dim_canal
UNION ALL SELECT 'dim_geografia', 'semantic', count(*), NULL FROM dim_geografia
UNION ALL SELECT 'fato_vendas', 'semantic', count(*), ifnull(sum(receita_liquida), 0) FROM fato_vendas
UNION ALL SELECT 'mart_vendas_diarias', 'mart', count(*), ifnull(sum(faturamento), 0) FROM mart_vendas_diarias
UNION ALL SELECT 'mart_vendas_mensais', 'mart', count(*), ifnull(sum(faturamento), 0) FROM mart_vendas_mensais
UNION ALL SELECT 'mart_vendas_cliente', 'mart', count(*), ifnull(sum(receita_total), 0) FROM mart_vendas_cliente
UNION ALL SELECT 'mart_vendas_produto', 'mart', count(*), ifnull(sum(receita_liquida), 0) FROM mart_vendas_produto
UNION ALL SELECT 'mart_vendas_cupom', 'mart', count(*), ifnull(sum(receita_liquida), 0) FROM mart_vendas_cupom
