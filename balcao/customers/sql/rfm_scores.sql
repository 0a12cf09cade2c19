-- uses: valid_sales
SELECT *, (1 + 5 * (rank() OVER (ORDER BY dias DESC) - 1) // count(*) OVER ())::INT AS nota_r,
       (1 + 5 * (rank() OVER (ORDER BY pedidos) - 1) // count(*) OVER ())::INT AS nota_f,
       (1 + 5 * (rank() OVER (ORDER BY receita) - 1) // count(*) OVER ())::INT AS nota_m
FROM (
    SELECT cpf_hash, (DATE '2023-12-31' - max(dt_venda))::INT AS dias, count(DISTINCT cod_pedido) AS pedidos,
           sum(vlr_venda_pago) AS receita
    FROM valid_sales WHERE cpf_hash IS NOT NULL GROUP BY cpf_hash
)
