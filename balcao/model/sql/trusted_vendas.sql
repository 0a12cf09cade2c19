-- uses: cleaned_deliveries
SELECT * EXCLUDE (entrega, id_evento, ts_evento, dt_carga)
FROM cleaned_deliveries
WHERE entrega = 'carga' AND dt_venda IS NOT NULL
