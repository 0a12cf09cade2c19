-- uses: anonymised_trusted
SELECT cpf_hash, count(*) AS linhas_trusted, count(*) AS linhas_fato, cpf_hash IS NOT NULL AS na_dimensao,
       sum(vlr_venda_pago) FILTER (flg_valido = 1) AS receita_total
FROM anonymised_trusted
GROUP BY cpf_hash
