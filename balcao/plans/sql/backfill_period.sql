-- uses: trusted_vendas, recent_sales
SELECT dt_venda, sum(antes)::BIGINT AS linhas_antes, sum(depois)::BIGINT AS linhas_depois,
       sum(antes * flg_valido * vlr_venda_pago) AS receita_antes,
       sum(depois * flg_valido * vlr_venda_pago) AS receita_depois
FROM (
    SELECT *, 1 AS antes, (dt_venda < DATE '2023-12-01')::INT AS depois FROM trusted_vendas
    UNION ALL SELECT *, 0, 1 FROM recent_sales WHERE dt_venda >= DATE '2023-12-01'
)
GROUP BY dt_venda
