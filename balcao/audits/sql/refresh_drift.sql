-- uses: recent_sales, refreshed_trusted
WITH sides AS (
    SELECT lado, cod_pedido, cod_material, list_sort(list(DISTINCT linha)) AS linhas,
           list_sort(list(DISTINCT (status_oms, flg_faturada, flg_aprovada, vlr_receita_faturada,
                                    vlr_venda_pago, vlr_venda_desconto))) AS valores,
           sum(flg_valido * vlr_venda_pago) AS receita
    FROM (
        SELECT 'origem' AS lado, r AS linha, * FROM recent_sales r
        UNION ALL SELECT 'tabela', r, * FROM refreshed_trusted r
    )
    WHERE dt_venda >= DATE '2023-12-01' AND cod_pedido IS NOT NULL AND cod_material IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT cod_pedido, cod_material,
       CASE WHEN t.lado IS NULL THEN 'missing' WHEN o.lado IS NULL THEN 'surplus'
            WHEN o.valores IS DISTINCT FROM t.valores THEN 'values' ELSE 'description' END AS motivo,
       ifnull(o.receita, 0) AS receita_origem, ifnull(t.receita, 0) AS receita_tabela
FROM (FROM sides WHERE lado = 'origem') o
FULL JOIN (FROM sides WHERE lado = 'tabela') t USING (cod_pedido, cod_material)
WHERE o.linhas IS DISTINCT FROM t.linhas
