-- uses: mart_vendas_mensais
SELECT ano_mes, marca, faturamento, share_marca_pct, variacao_mom_pct, variacao_yoy_pct,
       row_number() OVER (ORDER BY faturamento DESC, marca)::INT AS posicao
FROM mart_vendas_mensais
WHERE ano_mes = '2023-12'
