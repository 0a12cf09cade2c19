-- uses: mart_vendas_diarias
SELECT ano_mes, ano, mes, nome_mes, trimestre, des_ciclo, marca,
       ifnull(COLUMNS('^flg_(mes_atual|ultimo_mes|ly_mes|ano_atual|ly_ano)$'), 0),
       sum(COLUMNS('^(faturamento|receita_bruta|desconto_total)$')),
       sum(COLUMNS('^(pedidos|clientes_distintos|pedidos_cancelados)$'))::BIGINT
FROM mart_vendas_diarias
GROUP BY ALL
