-- uses: mart_vendas_cliente
SELECT row_number() OVER (ORDER BY receita_total DESC, cpf_hash)::INT AS posicao,
       cpf_hash, receita_total, pedidos_total, marca_preferida, segmento_recencia
FROM mart_vendas_cliente
WHERE categoria_preferida = 'CAT-1' AND cpf_hash IS NOT NULL
QUALIFY posicao <= 10
