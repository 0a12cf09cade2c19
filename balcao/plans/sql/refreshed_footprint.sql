-- uses: refreshed_trusted, refreshed_fact, refresh_day
SELECT *
FROM {rerun: customer_footprint with trusted_vendas=refreshed_trusted, fato_vendas=refreshed_fact, run_day=refresh_day}
