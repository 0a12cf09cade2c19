SELECT cod_pedido, cod_material, min(ts_evento) FILTER (flg_aprovada = 1) AS ts_aprovado,
       min(ts_evento) FILTER (flg_aprovada = 1 AND flg_faturada = 1) AS ts_faturado,
       min(ts_evento) FILTER (status_oms = '4. Cancelado') AS ts_cancelado,
       (epoch_us(ts_faturado) - epoch_us(ts_aprovado)) // 1000000 AS espera_segundos,
       CASE WHEN ts_cancelado IS NOT NULL THEN 'cancelled' WHEN ts_faturado IS NOT NULL THEN 'invoiced'
            WHEN ts_aprovado + INTERVAL 72 HOUR < max(agora) THEN 'overdue' ELSE 'waiting' END AS situacao
FROM (SELECT *, max(ts_evento) OVER () AS agora FROM tb_vendas_feed)
WHERE cod_pedido IS NOT NULL AND cod_material IS NOT NULL
GROUP BY 1, 2
HAVING ts_aprovado IS NOT NULL
