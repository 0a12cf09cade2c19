-- uses: distinct_events
SELECT date_trunc('hour', ts_evento) AS hora, des_canal_venda_final, count(*) AS eventos,
       count(DISTINCT cod_pedido) AS pedidos,
       count(DISTINCT cod_pedido) FILTER (status_oms = '4. Cancelado') AS pedidos_cancelados,
       {percent: pedidos_cancelados / pedidos} AS taxa_cancelamento_pct
FROM distinct_events
GROUP BY 1, 2
