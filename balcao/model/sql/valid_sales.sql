-- uses: trusted_vendas
SELECT * FROM trusted_vendas WHERE flg_valido = 1
