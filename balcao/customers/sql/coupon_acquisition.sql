-- uses: valid_sales
WITH sales AS (FROM valid_sales WHERE cpf_hash IS NOT NULL AND cod_pedido IS NOT NULL),
firsts AS (
    SELECT DISTINCT ON (cpf_hash) cpf_hash, dt_venda, cod_pedido, min(des_cupom) AS des_cupom,
           sum(vlr_venda_pago) AS receita, sum(vlr_venda_desconto) AS desconto
    FROM sales GROUP BY 1, 2, 3 ORDER BY 2, 3
),
customers AS (
    SELECT *, (
        SELECT sum(vlr_venda_pago) FROM sales s
        WHERE s.cpf_hash = f.cpf_hash AND s.cod_pedido != f.cod_pedido AND s.dt_venda - f.dt_venda BETWEEN 1 AND 90
    ) AS recompra
    FROM firsts f
)
SELECT des_cupom, count(*) AS clientes_novos, sum(receita) AS receita_inicial, sum(desconto) AS desconto_inicial,
       count(recompra) AS clientes_recompra, ifnull(sum(recompra), 0) AS receita_recompra,
       100 * count(recompra) / count(*) AS recompra_pct
FROM customers
GROUP BY des_cupom
