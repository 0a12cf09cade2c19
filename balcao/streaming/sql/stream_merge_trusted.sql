-- uses: trusted_vendas, distinct_events
WITH accepted AS (
    FROM distinct_events WHERE cod_pedido IS NOT NULL AND cod_material IS NOT NULL AND dt_carga - dt_venda <= 14
),
earliest AS (SELECT DISTINCT ON (cod_pedido, cod_material) * FROM accepted ORDER BY ts_evento, id_evento),
latest AS (SELECT DISTINCT ON (cod_pedido, cod_material) * FROM accepted ORDER BY ts_evento DESC, id_evento DESC),
all_rows AS (
    FROM trusted_vendas
    UNION ALL
    SELECT * EXCLUDE (id_evento, ts_evento, dt_carga)
    FROM earliest ANTI JOIN trusted_vendas USING (cod_pedido, cod_material)
)
SELECT t.* REPLACE (
           e.status_oms AS status_oms, e.flg_faturada AS flg_faturada, e.flg_aprovada AS flg_aprovada,
           e.flg_valido AS flg_valido, e.vlr_receita_faturada AS vlr_receita_faturada,
           e.vlr_venda_pago AS vlr_venda_pago, e.vlr_venda_desconto AS vlr_venda_desconto, e.cpf_hash AS cpf_hash),
       id_evento
FROM all_rows t JOIN latest e ON e.cod_pedido = t.cod_pedido AND e.cod_material = t.cod_material
UNION ALL
SELECT *, NULL FROM all_rows ANTI JOIN latest USING (cod_pedido, cod_material)
