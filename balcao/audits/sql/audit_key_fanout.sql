-- uses: keyed_sales
SELECT dimensao, chave, count(DISTINCT descricao) AS variantes, count(*) AS linhas,
       sum(receita_liquida) AS receita, receita * (variantes - 1) AS receita_inflada
FROM (
    SELECT receita_liquida, unnest(['dim_produto', 'dim_canal', 'dim_geografia']) AS dimensao,
           unnest([id_produto, id_canal, id_geografia]) AS chave,
           unnest([[cod_material, cod_material_pai, marca_ind, categoria_final_nivel1],
                   [des_canal_venda_final, fonte_de_trafego_nivel_1, des_midia_canal],
                   [regiao, uf, des_cidade]]) AS descricao
    FROM keyed_sales
)
WHERE chave IS NOT NULL
GROUP BY 1, 2
HAVING variantes > 1
