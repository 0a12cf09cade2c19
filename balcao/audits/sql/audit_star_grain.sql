-- uses: dim_tempo, dim_produto, dim_cliente, dim_canal, dim_geografia, fato_vendas
SELECT tabela, ifnull(sum(n), 0)::BIGINT AS linhas, count(n) AS chaves, count(*) FILTER (n > 1) AS chaves_repetidas
FROM unnest(['dim_tempo', 'dim_produto', 'dim_cliente', 'dim_canal', 'dim_geografia', 'fato_vendas']) AS t(tabela)
LEFT JOIN (
    SELECT 'dim_tempo' AS tabela, count(*) AS n FROM dim_tempo GROUP BY id_tempo
    UNION ALL SELECT 'dim_produto', count(*) FROM dim_produto GROUP BY id_produto
    UNION ALL SELECT 'dim_cliente', count(*) FROM dim_cliente GROUP BY id_cliente
    UNION ALL SELECT 'dim_canal', count(*) FROM dim_canal GROUP BY id_canal
    UNION ALL SELECT 'dim_geografia', count(*) FROM dim_geografia GROUP BY id_geografia
    UNION ALL SELECT 'fato_vendas', count(*) FROM fato_vendas GROUP BY cod_pedido, cod_material
) USING (tabela)
GROUP BY tabela
