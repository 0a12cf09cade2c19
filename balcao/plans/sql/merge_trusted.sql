-- uses: trusted_vendas, recent_sales
WITH source AS (
    SELECT * FROM (SELECT DISTINCT * FROM recent_sales WHERE dt_venda >= DATE '2023-12-18')
    WHERE cod_pedido IS NOT NULL AND cod_material IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY cod_pedido, cod_material) = 1
),
paired AS (
    SELECT t.*, s AS novo,
           s.cod_pedido IS NOT NULL AND
           (t.status_oms, t.flg_faturada, t.flg_aprovada, t.vlr_receita_faturada, t.vlr_venda_pago,
            t.vlr_venda_desconto) IS DISTINCT FROM
           (s.status_oms, s.flg_faturada, s.flg_aprovada, s.vlr_receita_faturada, s.vlr_venda_pago,
            s.vlr_venda_desconto) AS muda
    FROM trusted_vendas t LEFT JOIN source s ON s.cod_pedido = t.cod_pedido AND s.cod_material = t.cod_material
)
SELECT * EXCLUDE (novo, muda), 'kept' AS acao FROM paired WHERE NOT muda
UNION ALL
SELECT * EXCLUDE (novo, muda) REPLACE (
           novo.status_oms AS status_oms, novo.flg_faturada AS flg_faturada, novo.flg_aprovada AS flg_aprovada,
           novo.flg_valido AS flg_valido, novo.vlr_receita_faturada AS vlr_receita_faturada,
           novo.vlr_venda_pago AS vlr_venda_pago, novo.vlr_venda_desconto AS vlr_venda_desconto,
           novo.cpf_hash AS cpf_hash),
       'updated'
FROM paired WHERE muda
UNION ALL
SELECT *, 'inserted' FROM source ANTI JOIN trusted_vendas USING (cod_pedido, cod_material)
