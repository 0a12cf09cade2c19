-- uses: dim_cliente
WITH records AS (
    SELECT DISTINCT ON (cpf_hash) * FROM cadastro_cliente
    WHERE uf IS NOT NULL
    ORDER BY ts_atualizacao DESC, id_registro DESC
)
SELECT cpf_hash, r.regiao, r.uf AS estado, r.des_cidade AS cidade, 'registry' AS origem, id_registro,
       (r.uf IS DISTINCT FROM d.estado) OR (r.des_cidade IS DISTINCT FROM d.cidade) AS mudou
FROM dim_cliente d JOIN records r USING (cpf_hash)
UNION ALL
SELECT cpf_hash, regiao, estado, cidade, 'last_order', NULL, false
FROM dim_cliente ANTI JOIN records USING (cpf_hash)
