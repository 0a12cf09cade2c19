-- uses: valid_sales
SELECT dt_venda, (dt_venda = DATE '2023-12-30')::INT AS flg_ontem,
       sum(if(de_marca, vlr_venda_pago, 0)) AS faturamento,
       sum(if(de_marca AND des_cupom IS NOT NULL, vlr_venda_pago, 0)) AS faturamento_com_cupom,
       count(DISTINCT cod_pedido) FILTER (de_marca) AS pedidos,
       {percent: faturamento / sum(vlr_venda_pago)} AS share_dia_pct
FROM (SELECT *, fonte_de_trafego_nivel_1 = '4. Brand Awareness' AS de_marca FROM valid_sales)
GROUP BY dt_venda
