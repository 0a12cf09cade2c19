WITH cut AS (
    SELECT id_linha, nome_arquivo, [nullif(campo, '') FOR campo IN string_split(linha, ';')] AS f FROM tb_vendas_csv
),
judged AS (
    SELECT *, CASE
        WHEN f[1] = 'cod_un_negocio' THEN 'header'
        WHEN len(f) IS DISTINCT FROM 29 THEN 'field_count'
        WHEN list_contains(
            [x IS NULL OR (x SIMILAR TO '\d{4}-\d\d-\d\d' AND try_strptime(x, '%Y-%m-%d') IS NOT NULL)
             FOR x IN [f[6]]]
            || [x IS NULL OR (x SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'
                              AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
                FOR x IN [f[7]]]
            || [x IS NULL OR (x SIMILAR TO '-?\d+' AND try_cast(x AS INT) IS NOT NULL)
                FOR x IN [f[19], f[20], f[22], f[23]]]
            || [x IS NULL OR (x SIMILAR TO '-?\d+' AND try_cast(x AS BIGINT) IS NOT NULL)
                FOR x IN [f[28]]]
            || [x IS NULL OR (x SIMILAR TO '-?\d+(\.\d\d?)?' AND try_cast(x AS DECIMAL(18, 2)) IS NOT NULL)
                FOR x IN [f[24], f[25], f[26], f[29]]],
            false) THEN 'bad_value'
        ELSE 'loaded' END AS situacao,
        if(situacao = 'loaded', f, NULL) AS v
    FROM cut
)
SELECT id_linha, nome_arquivo, situacao, v[1] AS cod_un_negocio, v[2] AS cod_pedido, v[3] AS cod_material,
       v[4] AS cod_material_pai, v[5] AS apresentacao_combo, v[6]::DATE AS dt_venda,
       v[7]::TIMESTAMP AS dt_hora_venda, v[8] AS cod_ciclo, v[9] AS des_ciclo, v[10] AS marca_ind,
       v[11] AS categoria_final_nivel1, v[12] AS regiao, v[13] AS uf, v[14] AS des_cidade,
       v[15] AS des_canal_venda_final, v[16] AS fonte_de_trafego_nivel_1, v[17] AS des_midia_canal,
       v[18] AS des_cupom, v[19]::INT AS flg_pedidos_cd, v[20]::INT AS flg_pedidos_pickup, v[21] AS status_oms,
       v[22]::INT AS flg_faturada, v[23]::INT AS flg_aprovada, v[24]::DECIMAL(18, 2) AS vlr_receita_faturada,
       v[25]::DECIMAL(18, 2) AS vlr_venda_pago, v[26]::DECIMAL(18, 2) AS vlr_venda_desconto, v[27] AS cpf_hash,
       v[29]::DECIMAL(18, 2) AS vlr_receita_bruta_omni
FROM judged
