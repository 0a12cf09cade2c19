SELECT DISTINCT ON (cpf_hash) cpf_hash, regiao, uf AS estado, des_cidade AS cidade, dt_venda AS dt_ultimo_pedido
FROM (FROM tb_vendas UNION ALL BY NAME FROM tb_vendas_feed)
WHERE cpf_hash IS NOT NULL AND dt_venda IS NOT NULL
ORDER BY dt_venda DESC, dt_hora_venda DESC, uf DESC, des_cidade DESC, regiao DESC
