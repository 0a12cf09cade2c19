-- uses: trusted_vendas
WITH days AS (
    SELECT DISTINCT ON (cpf_hash, dt_venda) cpf_hash, dt_venda, [regiao, uf, des_cidade] AS endereco
    FROM trusted_vendas WHERE cpf_hash IS NOT NULL
    ORDER BY dt_hora_venda DESC, uf DESC, des_cidade DESC, regiao DESC
),
moves AS (
    FROM days QUALIFY endereco IS DISTINCT FROM lag(endereco) OVER (PARTITION BY cpf_hash ORDER BY dt_venda)
)
SELECT cpf_hash, (row_number() OVER history)::INT AS versao, endereco[1] AS regiao, endereco[2] AS estado,
       endereco[3] AS cidade, dt_venda AS dt_inicio, lead(dt_venda) OVER history AS dt_fim, dt_fim IS NULL AS atual
FROM moves
WINDOW history AS (PARTITION BY cpf_hash ORDER BY dt_venda)
