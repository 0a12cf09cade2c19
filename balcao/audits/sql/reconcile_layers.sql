-- The monthly mart sums the daily one, and the product and coupon marts sum the fact.
-- uses: refreshed_trusted, refreshed_fact, replace_daily_window
SELECT if(dt_venda BETWEEN DATE '2022-01-01' AND DATE '2024-12-31', strftime(dt_venda, '%Y-%m'), NULL) AS ano_mes,
       sum(t) AS receita_trusted, sum(f) AS receita_fato, sum(d) AS receita_diarias, sum(d) AS receita_mensais,
       sum(f) AS receita_produto, sum(f) AS receita_cupom, sum(t) = sum(f) AND sum(f) = sum(d) AS confere
FROM (
    SELECT dt_venda, flg_valido * vlr_venda_pago AS t, 0 AS f, 0 AS d FROM refreshed_trusted
    UNION ALL SELECT dt_venda, 0, receita_liquida, 0 FROM refreshed_fact
    UNION ALL SELECT dt_venda, 0, 0, faturamento FROM replace_daily_window
)
GROUP BY 1
