-- uses: star_join, run_day
WITH shelves AS (
    SELECT cpf_hash, categoria, marca, sum(receita_liquida) AS receita,
           count(DISTINCT cod_pedido) AS pedidos, max(dt_venda) AS ultima
    FROM star_join WHERE flg_valido = 1 GROUP BY ALL
),
customers AS (
    SELECT cpf_hash, categoria, marca, sum(receita) OVER customer AS receita_total,
           (sum(pedidos) OVER customer)::BIGINT AS pedidos_total, max(ultima) OVER customer AS ultima_compra
    FROM shelves
    WINDOW customer AS (PARTITION BY cpf_hash)
    QUALIFY row_number() OVER (PARTITION BY cpf_hash ORDER BY receita DESC, categoria, marca) = 1
),
aged AS (SELECT *, ((SELECT hoje FROM run_day) - ultima_compra)::INT AS dias FROM customers)
SELECT cpf_hash, cpf_hash AS id_cliente, receita_total, pedidos_total,
       {ratio: receita_total / pedidos_total} AS ticket_medio, ultima_compra,
       categoria AS categoria_preferida, marca AS marca_preferida, dias AS dias_desde_ultima_compra,
       if(dias <= 30, 'Ativo', if(dias <= 90, 'Em risco', 'Inativo')) AS segmento_recencia
FROM aged
