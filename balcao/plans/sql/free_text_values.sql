-- uses: trusted_vendas, fato_vendas, dim_canal, mart_vendas_cupom
SELECT tabela, campo, valor, count(*) AS linhas
FROM (
    SELECT 'trusted_vendas' AS tabela, 'des_cupom' AS campo, des_cupom AS valor FROM trusted_vendas
    UNION ALL SELECT 'trusted_vendas', 'des_midia_canal', des_midia_canal FROM trusted_vendas
    UNION ALL SELECT 'fato_vendas', 'des_cupom', des_cupom FROM fato_vendas
    UNION ALL SELECT 'fato_vendas', 'des_midia_canal', des_midia_canal FROM fato_vendas JOIN dim_canal USING (id_canal)
    UNION ALL SELECT 'dim_canal', 'des_midia_canal', des_midia_canal FROM dim_canal
    UNION ALL SELECT 'mart_vendas_cupom', 'des_cupom', des_cupom FROM mart_vendas_cupom
)
GROUP BY ALL
