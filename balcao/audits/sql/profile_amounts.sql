SELECT strftime(dt_venda, '%Y-%m') AS ano_mes, coluna, count(*) AS linhas, count(*) - count(v) AS nulos,
       count(*) FILTER (v < 0) AS negativos, count(*) FILTER (v = 0) AS zeros,
       min(v) AS minimo, max(v) AS maximo, sum(v) AS soma, avg(v) AS media
FROM tb_vendas
UNPIVOT INCLUDE NULLS (
    v FOR coluna IN (vlr_receita_faturada, vlr_venda_pago, vlr_venda_desconto, vlr_receita_bruta_omni)
)
GROUP BY 1, 2
