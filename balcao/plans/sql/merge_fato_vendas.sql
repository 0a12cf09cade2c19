-- uses: fato_vendas, refreshed_trusted
WITH recent AS (
    SELECT *, (status_oms, receita_liquida, receita_bruta, desconto, receita_faturada,
               flg_faturada, flg_aprovada, flg_valido, flg_cancelado) AS mutavel
    FROM {rerun: fato_vendas with trusted_vendas=refreshed_trusted}
    WHERE dt_venda >= DATE '2023-12-18' AND cod_pedido IS NOT NULL AND cod_material IS NOT NULL
),
source AS (
    SELECT DISTINCT ON (cod_pedido, cod_material) * FROM recent
    QUALIFY count(DISTINCT mutavel) OVER (PARTITION BY cod_pedido, cod_material) = 1
),
paired AS (
    SELECT f.*, s AS novo,
           s.cod_pedido IS NOT NULL AND s.mutavel IS DISTINCT FROM
           (f.status_oms, f.receita_liquida, f.receita_bruta, f.desconto, f.receita_faturada,
            f.flg_faturada, f.flg_aprovada, f.flg_valido, f.flg_cancelado) AS muda
    FROM fato_vendas f LEFT JOIN source s ON s.cod_pedido = f.cod_pedido AND s.cod_material = f.cod_material
)
SELECT * EXCLUDE (novo, muda), 'kept' AS acao FROM paired WHERE NOT muda
UNION ALL
SELECT * EXCLUDE (novo, muda) REPLACE (
           novo.status_oms AS status_oms, novo.receita_liquida AS receita_liquida,
           novo.receita_bruta AS receita_bruta, novo.desconto AS desconto,
           novo.receita_faturada AS receita_faturada, novo.flg_faturada AS flg_faturada,
           novo.flg_aprovada AS flg_aprovada, novo.flg_valido AS flg_valido, novo.flg_cancelado AS flg_cancelado),
       'updated'
FROM paired WHERE muda
UNION ALL
SELECT * EXCLUDE (mutavel) REPLACE (
           (cod_material = min(cod_material) OVER (PARTITION BY cod_pedido)
            AND NOT EXISTS (FROM fato_vendas f WHERE f.cod_pedido = source.cod_pedido))::INT AS quantidade_pedidos),
       'inserted'
FROM source ANTI JOIN fato_vendas USING (cod_pedido, cod_material)
