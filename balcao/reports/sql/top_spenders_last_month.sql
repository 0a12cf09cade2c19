-- uses: valid_sales
SELECT categoria, row_number() OVER (PARTITION BY categoria ORDER BY receita DESC, cpf_hash)::INT AS posicao,
       cpf_hash, receita, pedidos
FROM (
    SELECT categoria_final_nivel1 AS categoria, cpf_hash, sum(vlr_venda_pago) AS receita,
           count(DISTINCT cod_pedido) AS pedidos
    FROM valid_sales WHERE strftime(dt_venda, '%Y-%m') = '2023-11' GROUP BY ALL
)
WHERE categoria IS NOT NULL AND cpf_hash IS NOT NULL
QUALIFY posicao <= 10
