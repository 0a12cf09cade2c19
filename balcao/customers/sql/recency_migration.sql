-- uses: valid_sales
WITH customers AS (
    SELECT DATE '2023-09-30' - max(dt_venda) FILTER (dt_venda <= DATE '2023-09-30') AS antes,
           DATE '2023-12-31' - max(dt_venda) AS depois,
           sum(if(dt_venda >= DATE '2023-10-01', vlr_venda_pago, 0)) AS gasto
    FROM valid_sales WHERE cpf_hash IS NOT NULL AND dt_venda <= DATE '2023-12-31' GROUP BY cpf_hash
)
SELECT *, 100 * clientes / sum(clientes) OVER (PARTITION BY segmento_antes) AS share_pct
FROM (
    SELECT if(antes IS NULL, 'Sem compra', if(antes <= 30, 'Ativo', if(antes <= 90, 'Em risco', 'Inativo')))
               AS segmento_antes,
           if(depois <= 30, 'Ativo', if(depois <= 90, 'Em risco', 'Inativo')) AS segmento_depois,
           count(*) AS clientes, sum(gasto) AS receita
    FROM customers GROUP BY 1, 2
)
