-- The totals of each month and brand with all campaigns taken as one.
-- uses: campaign_month_totals
SELECT ano_mes, ano, mes, nome_mes, trimestre, '' AS des_ciclo, marca, COLUMNS('^flg_'),
       sum(COLUMNS('^(faturamento|receita_bruta|desconto_total)$')),
       sum(COLUMNS('^(pedidos|clientes_distintos|pedidos_cancelados)$'))::BIGINT
FROM campaign_month_totals
GROUP BY ALL
