-- uses: keyed_sales
WITH unmarked AS (
    SELECT id_tempo, id_produto, id_cliente, id_canal, id_geografia, cod_pedido, cod_material, cod_material_pai,
           cpf_hash, dt_venda, cod_ciclo, des_ciclo, status_oms, des_canal_venda_final, marca_ind, des_cupom,
           receita_liquida, receita_bruta, desconto, receita_faturada, 1 AS quantidade_itens,
           flg_combo, flg_faturada, flg_aprovada, flg_valido, flg_cancelado, flg_pedidos_cd, flg_pedidos_pickup
    FROM keyed_sales
),
digested AS (
    SELECT *, md5('{' || concat_ws(', ', UNPACK(ifnull(COLUMNS(*)::VARCHAR, 'null'))) || '}') AS resumo FROM unmarked
)
SELECT COLUMNS(lambda name: name NOT LIKE 'flg%' AND name != 'resumo'),
       (row_number() OVER items_of_order = 1)::INT AS quantidade_pedidos, COLUMNS('^flg')
FROM digested
WINDOW items_of_order AS (PARTITION BY cod_pedido ORDER BY cod_material NULLS FIRST, resumo)
