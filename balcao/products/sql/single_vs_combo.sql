-- uses: keyed_sales
SELECT cod_material, sum((1 - flg_combo) * vlr_venda_pago) AS receita_individual,
       sum(flg_combo * vlr_venda_pago) AS receita_combo,
       count(DISTINCT cod_pedido) FILTER (flg_combo = 0) AS pedidos_individual,
       count(DISTINCT cod_pedido) FILTER (flg_combo = 1) AS pedidos_combo,
       {percent: receita_combo / sum(vlr_venda_pago)} AS share_combo_pct,
       ['INDIVIDUAL', 'EMPATE', 'COMBO'][2 + sign(receita_combo - receita_individual)] AS vencedor
FROM keyed_sales
WHERE flg_valido = 1 AND cod_ciclo = '202201' AND cod_material IS NOT NULL
GROUP BY cod_material
