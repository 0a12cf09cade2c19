-- The three deliveries of order items, cleaned alike and told apart by `entrega`.
WITH deliveries AS (
    SELECT 'carga' AS entrega, * FROM tb_vendas
    UNION ALL BY NAME SELECT 'recarga' AS entrega, * FROM tb_vendas_recarga
    UNION ALL BY NAME SELECT 'feed' AS entrega, * FROM tb_vendas_feed
),
trimmed AS (
    SELECT *, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$' AS padding,
           upper(regexp_replace(apresentacao_combo, padding, '', 'g')) AS apresentacao,
           regexp_replace(des_ciclo, padding, '', 'g') AS campanha,
           lower(regexp_replace(des_midia_canal, padding, '', 'g')) AS midia
    FROM deliveries
)
SELECT entrega, id_evento, ts_evento, dt_carga,
       cod_un_negocio, cod_pedido, cod_material, cod_material_pai, apresentacao AS apresentacao_combo,
       dt_venda, dt_hora_venda, cod_ciclo, if(campanha = 'SEM INFO', 'REGULAR', campanha) AS des_ciclo,
       marca_ind, categoria_final_nivel1, regiao, uf, des_cidade,
       des_canal_venda_final, fonte_de_trafego_nivel_1,
       if(midia = 'salesfoce', 'salesforce', midia) AS des_midia_canal, des_cupom,
       ifnull(flg_pedidos_cd, 0) AS flg_pedidos_cd, ifnull(flg_pedidos_pickup, 0) AS flg_pedidos_pickup,
       status_oms, flg_faturada, flg_aprovada, if(flg_aprovada = 1 AND flg_faturada = 1, 1, 0) AS flg_valido,
       ifnull(vlr_receita_faturada, 0) AS vlr_receita_faturada, ifnull(vlr_venda_pago, 0) AS vlr_venda_pago,
       ifnull(vlr_venda_desconto, 0) AS vlr_venda_desconto, cpf_hash
FROM trimmed
