-- uses: star_join
SELECT ano_mes, ano, mes, nome_mes, ifnull(COLUMNS('^flg_(mes_atual|ultimo_mes|ly_mes)$'), 0),
       des_cupom, canal_semantico, marca, count(DISTINCT cod_pedido) AS pedidos,
       sum(receita_liquida) AS receita_liquida, sum(desconto) AS desconto_total,
       {ratio: sum(receita_liquida) / count(DISTINCT cod_pedido)} AS ticket_medio
FROM star_join
WHERE flg_valido = 1
GROUP BY ALL
