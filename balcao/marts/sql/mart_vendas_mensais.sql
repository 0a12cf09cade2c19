-- uses: whole_month_totals
SELECT * EXCLUDE (des_ciclo)
FROM {rerun: mart_vendas_mensais_ciclo with campaign_month_totals=whole_month_totals}
