-- uses: dim_tempo, dim_produto, dim_cliente, dim_canal, dim_geografia, fato_vendas
SELECT dimensao, strftime(dt_venda, '%Y-%m') AS ano_mes, count(*) AS linhas,
       count(*) FILTER (nula) AS chaves_nulas, count(*) FILTER (NOT nula AND NOT achada) AS orfas,
       sum(if(achada, 0, receita_liquida)) AS receita_sem_dimensao
FROM (
    SELECT dt_venda, receita_liquida,
           unnest(['dim_tempo', 'dim_produto', 'dim_cliente', 'dim_canal', 'dim_geografia']) AS dimensao,
           unnest([id_tempo IS NULL, id_produto IS NULL, id_cliente IS NULL, id_canal IS NULL,
                   id_geografia IS NULL]) AS nula,
           unnest([id_tempo IN (SELECT id_tempo FROM dim_tempo),
                   id_produto IN (SELECT id_produto FROM dim_produto),
                   id_cliente IN (SELECT id_cliente FROM dim_cliente),
                   id_canal IN (SELECT id_canal FROM dim_canal),
                   id_geografia IN (SELECT id_geografia FROM dim_geografia)]) AS achada
    FROM fato_vendas
)
GROUP BY 1, 2
