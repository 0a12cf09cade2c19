-- uses: distinct_events
SELECT *, 100 * sum(eventos) OVER so_far / nullif(sum(eventos) OVER (), 0) AS cobertura_eventos_pct,
       100 * sum(cancelamentos) OVER so_far / nullif(sum(cancelamentos) OVER (), 0) AS cobertura_cancelamentos_pct,
       atraso_dias <= 14 AS na_janela
FROM (
    SELECT (dt_carga - dt_venda)::INT AS atraso_dias, count(*) AS eventos,
           count(*) FILTER (status_oms = '4. Cancelado') AS cancelamentos,
           sum(if(status_oms = '4. Cancelado', vlr_venda_pago, 0)) AS valor_cancelado
    FROM distinct_events WHERE dt_venda IS NOT NULL GROUP BY 1
)
WINDOW so_far AS (ORDER BY atraso_dias)
