-- uses: distinct_events
SELECT * FROM distinct_events WHERE dt_venda IS NOT NULL
