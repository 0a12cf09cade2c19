-- An item keeps the date under which it was first stored, and ends with the values of its last source row.
-- uses: trusted_vendas, distinct_events
WITH daily_sources AS (
    SELECT dia, e.*
    FROM (SELECT DISTINCT dt_carga AS dia FROM distinct_events) JOIN distinct_events e ON e.dt_carga <= dia
    WHERE cod_pedido IS NOT NULL AND cod_material IS NOT NULL
    QUALIFY dt_venda >= dia - 14
        AND row_number() OVER (PARTITION BY dia, cod_pedido, cod_material ORDER BY ts_evento DESC, id_evento DESC) = 1
),
outcomes AS (
    SELECT cod_pedido, cod_material, arg_min(dt_venda, dia) AS dt_venda, arg_max(flg_valido, dia) AS flg_valido,
           arg_max(vlr_venda_pago, dia) AS vlr_venda_pago, arg_max(ifnull(status_oms, ''), dia) AS status_oms
    FROM daily_sources GROUP BY ALL
),
final_rows AS (
    SELECT cod_pedido, ifnull(t.dt_venda, o.dt_venda) AS dt_venda, ifnull(o.flg_valido, t.flg_valido) AS valido,
           ifnull(o.vlr_venda_pago, t.vlr_venda_pago) AS pago, ifnull(o.status_oms, t.status_oms) AS situacao
    FROM trusted_vendas t FULL JOIN outcomes o USING (cod_pedido, cod_material)
)
SELECT dt_venda, count(*) AS linhas, count(DISTINCT cod_pedido) AS pedidos, sum(valido)::BIGINT AS itens_validos,
       count(*) FILTER (situacao = '4. Cancelado') AS itens_cancelados, sum(valido * pago) AS faturamento
FROM final_rows
GROUP BY dt_venda
