-- uses: trusted_vendas, recent_sales
WITH incoming AS (
    SELECT cod_pedido, cod_material, count(*) FILTER (dt_venda >= DATE '2023-12-18') AS variantes
    FROM (SELECT DISTINCT * FROM recent_sales) GROUP BY ALL
),
stored AS (SELECT cod_pedido, cod_material, count(*) AS linhas FROM trusted_vendas GROUP BY ALL),
differences AS (
    SELECT cod_pedido, cod_material, concat_ws(',',
           max(if(t.flg_aprovada IS DISTINCT FROM s.flg_aprovada, 'flg_aprovada', NULL)),
           max(if(t.flg_faturada IS DISTINCT FROM s.flg_faturada, 'flg_faturada', NULL)),
           max(if(t.status_oms IS DISTINCT FROM s.status_oms, 'status_oms', NULL)),
           max(if(t.vlr_receita_faturada != s.vlr_receita_faturada, 'vlr_receita_faturada', NULL)),
           max(if(t.vlr_venda_desconto != s.vlr_venda_desconto, 'vlr_venda_desconto', NULL)),
           max(if(t.vlr_venda_pago != s.vlr_venda_pago, 'vlr_venda_pago', NULL))) AS lista
    FROM recent_sales s JOIN trusted_vendas t USING (cod_pedido, cod_material)
    WHERE s.dt_venda >= DATE '2023-12-18'
    GROUP BY ALL
)
SELECT cod_pedido, cod_material,
       CASE WHEN variantes = 0 THEN 'outside_window'
            WHEN cod_pedido IS NULL OR cod_material IS NULL THEN 'null_key'
            WHEN variantes > 1 THEN 'conflict'
            WHEN linhas IS NULL THEN 'insert'
            WHEN lista != '' THEN 'update'
            ELSE 'unchanged' END AS acao,
       if(acao = 'update', lista, NULL) AS colunas, ifnull(linhas, 0) AS linhas_alvo
FROM incoming
LEFT JOIN stored USING (cod_pedido, cod_material)
LEFT JOIN differences USING (cod_pedido, cod_material)
