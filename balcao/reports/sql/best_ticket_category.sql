-- uses: star_join
SELECT *, row_number() OVER (ORDER BY ticket_medio DESC, categoria)::INT AS posicao
FROM (
    SELECT categoria, sum(receita_liquida) AS faturamento, count(DISTINCT cod_pedido) AS pedidos,
           {ratio: faturamento / pedidos} AS ticket_medio
    FROM star_join WHERE flg_valido = 1 AND regiao = 'NORDESTE' AND mes = 12 GROUP BY categoria
)
