-- After a correct load only labels from the source can offend, and calendar labels of sales outside the calendar.
-- uses: dim_tempo, dim_cliente, dim_canal, dim_geografia, allowed_source_values
-- uses: mart_vendas_diarias, mart_vendas_mensais, mart_vendas_produto, mart_vendas_cupom
SELECT tabela, campo, valor, count(*) AS linhas
FROM (
    SELECT 'dim_tempo' AS tabela, 'des_ciclo' AS campo, des_ciclo AS valor FROM dim_tempo
    UNION ALL SELECT 'dim_cliente', 'regiao', regiao FROM dim_cliente
    UNION ALL SELECT 'dim_canal', 'des_canal_venda_final', des_canal_venda_final FROM dim_canal
    UNION ALL SELECT 'dim_canal', 'fonte_de_trafego_nivel_1', fonte_de_trafego_nivel_1 FROM dim_canal
    UNION ALL SELECT 'dim_geografia', 'regiao', regiao FROM dim_geografia
    UNION ALL SELECT 'mart_vendas_diarias', unnest(['des_ciclo', 'regiao', 'nome_mes', 'trimestre']),
                     unnest([des_ciclo, regiao, nome_mes, trimestre::VARCHAR]) FROM mart_vendas_diarias
    UNION ALL SELECT 'mart_vendas_mensais', unnest(['nome_mes', 'trimestre']),
                     unnest([nome_mes, trimestre::VARCHAR]) FROM mart_vendas_mensais
    UNION ALL SELECT 'mart_vendas_produto', 'des_ciclo', des_ciclo FROM mart_vendas_produto
    UNION ALL SELECT 'mart_vendas_cupom', 'nome_mes', nome_mes FROM mart_vendas_cupom
)
LEFT JOIN allowed_source_values USING (campo)
WHERE valor IS NULL OR NOT list_contains(permitidos, valor)
GROUP BY 1, 2, 3
