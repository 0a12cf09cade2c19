-- uses: refreshed_trusted, refreshed_fact, replace_daily_window
SELECT dt_venda, ifnull(t.n, 0) AS linhas_trusted, ifnull(f.n, 0) AS linhas_fato,
       ifnull(d.n, 0)::BIGINT AS itens_diarias, ifnull(f.valor, 0) AS receita_fato,
       ifnull(d.valor, 0) AS receita_diarias
FROM (SELECT dt_venda, count(*) AS n FROM refreshed_trusted GROUP BY 1) t
FULL JOIN (SELECT dt_venda, count(*) AS n, sum(receita_liquida) AS valor FROM refreshed_fact GROUP BY 1) f
    USING (dt_venda)
FULL JOIN (
    SELECT dt_venda, sum(itens_vendidos) AS n, sum(faturamento) AS valor FROM replace_daily_window GROUP BY 1
) d USING (dt_venda)
