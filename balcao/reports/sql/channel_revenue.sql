-- uses: mart_vendas_diarias
SELECT *, {percent: receita_bruta / sum(receita_bruta) OVER ()} AS share_pct,
       {percent: receita_bruta / sum(receita_bruta) OVER (PARTITION BY canal_agrupado)} AS share_no_canal_pct
FROM (
    SELECT canal_semantico, canal_agrupado, sum(receita_bruta) AS receita_bruta,
           sum(faturamento) AS faturamento, sum(itens_vendidos)::BIGINT AS itens_vendidos
    FROM mart_vendas_diarias GROUP BY 1, 2
)
