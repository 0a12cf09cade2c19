-- Trusted rows with the keys and measures of the fact.
-- uses: trusted_vendas
SELECT *,
       strftime(dt_venda, '%Y%m%d')::INT AS id_tempo,
       md5(cod_material[5:] || cod_material_pai[5:]) AS id_produto,
       cpf_hash AS id_cliente,
       md5(concat(des_canal_venda_final, fonte_de_trafego_nivel_1, des_midia_canal)) AS id_canal,
       md5(concat(uf, des_cidade)) AS id_geografia,
       flg_valido * vlr_venda_pago AS receita_liquida,
       flg_valido * (vlr_venda_pago + vlr_venda_desconto) AS receita_bruta,
       flg_valido * vlr_venda_desconto AS desconto,
       flg_valido * vlr_receita_faturada AS receita_faturada,
       if(apresentacao_combo = 'COMBO', 1, 0) AS flg_combo,
       if(status_oms = '4. Cancelado', 1, 0) AS flg_cancelado
FROM trusted_vendas
