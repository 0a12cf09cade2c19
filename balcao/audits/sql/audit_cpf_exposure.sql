WITH numbered AS (
    SELECT *, repeat('0', 11 - length(cpf_consumidor_full::VARCHAR)) || cpf_consumidor_full AS numero
    FROM tb_vendas WHERE cpf_consumidor_full IS NOT NULL
),
checked AS (
    SELECT cod_pedido, cpf_hash IS NULL AS hash_missing, cpf_hash != md5(numero) AS hash_mismatch,
           contains(translate(des_cupom, '.-', ''), numero) AS in_coupon,
           contains(translate(des_midia_canal, '.-', ''), numero) AS in_medium
    FROM numbered
)
SELECT cod_pedido, problema, count(*) AS linhas
FROM checked UNPIVOT (achado FOR problema IN (hash_missing, hash_mismatch, in_coupon, in_medium))
WHERE achado
GROUP BY 1, 2
