-- uses: mart_vendas_cupom
SELECT des_cupom, canal_semantico, sum(receita_liquida) AS receita_liquida,
       sum(desconto_total) AS desconto_total, sum(pedidos)::BIGINT AS pedidos,
       {ratio: sum(receita_liquida) / sum(pedidos)} AS ticket_medio,
       {percent: sum(receita_liquida) / max(do_cupom)} AS share_canal_pct,
       min(ano_mes) AS primeiro_mes, max(ano_mes) AS ultimo_mes
FROM (SELECT *, sum(receita_liquida) OVER (PARTITION BY des_cupom) AS do_cupom FROM mart_vendas_cupom)
WHERE des_cupom IS NOT NULL
GROUP BY 1, 2
