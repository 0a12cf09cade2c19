-- uses: trusted_vendas
SELECT * REPLACE (
    if(translate(cpf_hash, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') IN (
           SELECT translate(cpf_hash, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           FROM cadastro_cliente WHERE flg_exclusao = 1),
       NULL, cpf_hash) AS cpf_hash)
FROM trusted_vendas
