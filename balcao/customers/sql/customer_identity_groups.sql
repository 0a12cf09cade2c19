WITH RECURSIVE known AS (FROM tb_vendas WHERE cpf_hash IS NOT NULL),
ties AS (SELECT DISTINCT cpf_hash, unnest(['n' || cpf_consumidor_full, 'p' || cod_pedido]) AS elo FROM known),
links AS (SELECT DISTINCT a.cpf_hash AS de, b.cpf_hash AS para FROM ties a JOIN ties b USING (elo)),
reach(origem, cpf_hash) AS (
    SELECT DISTINCT cpf_hash, cpf_hash FROM known
    UNION SELECT origem, para FROM reach JOIN links ON de = cpf_hash AND origem < para
),
named AS (SELECT cpf_hash, min(origem) AS id_identidade FROM reach GROUP BY cpf_hash)
SELECT cpf_hash, id_identidade, hashes, pedidos
FROM named
JOIN (
    SELECT id_identidade, count(DISTINCT cpf_hash) AS hashes, count(DISTINCT cod_pedido) AS pedidos
    FROM known JOIN named USING (cpf_hash) GROUP BY 1
) USING (id_identidade)
