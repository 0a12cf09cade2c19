-- uses: fato_vendas, dim_tempo, dim_canal, dim_produto, dim_geografia, dim_cliente
SELECT f.cod_pedido, f.cod_material, f.cpf_hash, f.des_cupom, f.dt_venda,
       ano, mes, nome_mes, dia_semana, trimestre, ano_mes, ano_semana, t.des_ciclo, t.cod_ciclo,
       flg_ontem, flg_hoje, flg_ly_hoje, flg_ly_ontem, flg_mes_atual, flg_ultimo_mes, flg_ly_mes,
       flg_ano_atual, flg_ly_ano, canal_semantico, canal_agrupado, marca, categoria,
       g.regiao, g.estado, g.cidade, c.estado AS estado_cliente, c.cidade AS cidade_cliente,
       receita_liquida, receita_bruta, desconto, flg_combo, flg_valido, flg_cancelado
FROM fato_vendas f
LEFT JOIN dim_tempo t USING (id_tempo)
LEFT JOIN dim_canal USING (id_canal)
LEFT JOIN dim_produto USING (id_produto)
LEFT JOIN dim_geografia g USING (id_geografia)
LEFT JOIN dim_cliente c USING (id_cliente)
