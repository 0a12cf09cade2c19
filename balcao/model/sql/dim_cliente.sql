-- uses: trusted_vendas
SELECT DISTINCT ON (cpf_hash) cpf_hash AS id_cliente, cpf_hash, regiao, uf AS estado, des_cidade AS cidade
FROM trusted_vendas
WHERE cpf_hash IS NOT NULL
ORDER BY dt_venda DESC, dt_hora_venda DESC, uf DESC, des_cidade DESC, regiao DESC
