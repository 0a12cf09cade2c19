-- uses: mart_vendas_diarias
SELECT *, {percent: faturamento_ia / faturamento} AS share_ia_pct,
       {percent: faturamento_comparado / faturamento} AS share_comparado_pct
FROM (
    SELECT ano_mes, sum(faturamento) AS faturamento,
           sum(if(canal_semantico LIKE '% - IA', faturamento, 0)) AS faturamento_ia,
           sum(if(canal_semantico LIKE '% - Google Orgânico', faturamento, 0)) AS faturamento_comparado
    FROM mart_vendas_diarias WHERE ano_mes IS NOT NULL GROUP BY 1
)
