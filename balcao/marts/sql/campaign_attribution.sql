-- uses: valid_sales, cleaned_costs
WITH spent AS (
    SELECT cod_campanha, dt_custo AS dia, canal_semantico, ifnull(sum(vlr_investimento), 0) AS gasto
    FROM {rerun: labelled_channels with commonest_channels=cleaned_costs} GROUP BY ALL
),
shares AS (
    SELECT *, if(gasto > 0, gasto / sum(greatest(gasto, 0)) OVER (PARTITION BY dia, canal_semantico), 0) AS parte
    FROM spent
),
earned AS (
    SELECT dt_venda AS dia, canal_semantico, sum(vlr_venda_pago) AS receita,
           sum(vlr_venda_pago) FILTER (des_cupom IS NOT NULL) AS com_cupom
    FROM {rerun: labelled_channels with commonest_channels=valid_sales} GROUP BY ALL
)
SELECT cod_campanha, sum(gasto) AS investimento, ifnull(sum(parte * receita), 0) AS receita_atribuida,
       ifnull(sum(parte * com_cupom), 0) AS receita_com_cupom, receita_atribuida / nullif(investimento, 0) AS roi
FROM shares LEFT JOIN earned USING (dia, canal_semantico)
GROUP BY cod_campanha
