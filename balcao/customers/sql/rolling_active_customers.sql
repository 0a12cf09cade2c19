-- uses: valid_sales
WITH days AS (SELECT DATE '2022-01-01' + unnest(range(730))::INT AS dt_referencia),
states AS (
    SELECT dt_referencia, dt_referencia - max(dt_venda) AS parado, dt_referencia - min(dt_venda) AS idade
    FROM days
    LEFT JOIN (SELECT DISTINCT cpf_hash, dt_venda FROM valid_sales WHERE cpf_hash IS NOT NULL)
        ON dt_venda <= dt_referencia
    GROUP BY dt_referencia, cpf_hash
)
SELECT dt_referencia, count(*) FILTER (idade = 0) AS novos, count(*) FILTER (parado <= 30) AS ativos,
       count(*) FILTER (parado BETWEEN 31 AND 90) AS em_risco, count(*) FILTER (parado > 90) AS inativos
FROM states
GROUP BY dt_referencia
