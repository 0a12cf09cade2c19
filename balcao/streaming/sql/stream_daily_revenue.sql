-- uses: distinct_events
SELECT dt_venda, des_canal_venda_final, count(*) AS itens, count(DISTINCT cod_pedido) AS pedidos,
       count(*) FILTER (status_oms = '4. Cancelado') AS itens_cancelados,
       sum(flg_valido * vlr_venda_pago) AS faturamento
FROM (
    SELECT DISTINCT ON (cod_pedido, cod_material) * FROM distinct_events
    WHERE cod_pedido IS NOT NULL AND cod_material IS NOT NULL AND dt_venda IS NOT NULL
    ORDER BY ts_evento DESC, id_evento DESC
)
GROUP BY 1, 2
