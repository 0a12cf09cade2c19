-- uses: refreshed_trusted, refreshed_fact, replace_daily_window, refresh_day
SELECT *
FROM {rerun: full_load
      with trusted_vendas=refreshed_trusted, fato_vendas=refreshed_fact,
           mart_vendas_diarias=replace_daily_window, run_day=refresh_day}
