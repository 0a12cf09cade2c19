-- uses: valid_sales
WITH firsts AS (
    SELECT cpf_hash, date_trunc('month', min(dt_venda)) AS inicio,
           count(*) OVER (PARTITION BY date_trunc('month', min(dt_venda))) AS tamanho_coorte
    FROM valid_sales WHERE cpf_hash IS NOT NULL GROUP BY cpf_hash
)
SELECT *, sum(receita) OVER (PARTITION BY coorte ORDER BY meses) AS receita_acumulada
FROM (
    SELECT strftime(inicio, '%Y-%m') AS coorte, date_diff('month', inicio, dt_venda)::INT AS meses,
           count(DISTINCT cpf_hash) AS clientes, tamanho_coorte, 100 * clientes / tamanho_coorte AS retencao_pct,
           sum(vlr_venda_pago) AS receita
    FROM valid_sales JOIN firsts USING (cpf_hash) GROUP BY 1, 2, 4
)
