-- uses: trusted_vendas, fato_vendas, mart_vendas_cliente
SELECT cpf_hash, count(t) AS linhas_trusted, count(f) AS linhas_fato,
       cpf_hash IS NOT NULL AND count(t) > 0 AS na_dimensao,
       max(receita_total) AS receita_total, max(dias_desde_ultima_compra) AS dias_desde_ultima_compra
FROM (
    SELECT cpf_hash, 1 AS t FROM trusted_vendas
    UNION ALL BY NAME SELECT cpf_hash, 1 AS f FROM fato_vendas
    UNION ALL BY NAME SELECT cpf_hash, receita_total, dias_desde_ultima_compra FROM mart_vendas_cliente
)
GROUP BY cpf_hash
