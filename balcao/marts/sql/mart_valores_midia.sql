-- uses: mart_vendas_diarias, cleaned_costs
WITH spent AS (
    SELECT ano_mes, canal_semantico, sum(vlr_investimento) AS valor
    FROM {rerun: labelled_channels with commonest_channels=cleaned_costs} GROUP BY ALL
),
earned AS (
    SELECT ano_mes, canal_semantico, sum(faturamento) AS valor
    FROM mart_vendas_diarias WHERE ano_mes IS NOT NULL GROUP BY ALL
)
SELECT ano_mes, canal_semantico, ifnull(spent.valor, 0) AS investimento,
       ifnull(earned.valor, 0) AS receita_atribuida, {ratio: receita_atribuida / investimento} AS roi
FROM spent FULL JOIN earned USING (ano_mes, canal_semantico)
