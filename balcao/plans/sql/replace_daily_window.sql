-- uses: mart_vendas_diarias, refreshed_trusted, refreshed_fact, refresh_day
SELECT *
FROM {rerun: mart_vendas_diarias
      with trusted_vendas=refreshed_trusted, fato_vendas=refreshed_fact, run_day=refresh_day}
WHERE dt_venda >= DATE '2023-12-18'
UNION ALL BY NAME
SELECT *
FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'flg%') FROM mart_vendas_diarias)
LEFT JOIN (SELECT dt_venda, COLUMNS('^flg') FROM {rerun: dim_tempo with run_day=refresh_day}) USING (dt_venda)
WHERE dt_venda < DATE '2023-12-18'
