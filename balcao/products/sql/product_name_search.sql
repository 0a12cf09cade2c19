-- uses: keyed_sales
SELECT cod_material, nome_produto, marca, count(DISTINCT cod_pedido) AS pedidos,
       ifnull(sum((1 - flg_combo) * vlr_venda_pago), 0) AS receita_individual,
       ifnull(sum(flg_combo * vlr_venda_pago), 0) AS receita_combo
FROM cadastro_produto LEFT JOIN (FROM keyed_sales WHERE flg_valido = 1) USING (cod_material)
WHERE list_has_all(regexp_extract_all(lower(strip_accents(nome_produto)), '[\pL\p{Nd}]+'), ['locao', 'nevoa'])
GROUP BY 1, 2, 3
