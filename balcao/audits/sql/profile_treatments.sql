WITH cells AS (
    SELECT campo, valor_bruto,
           regexp_replace(valor_bruto, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS aparado
    FROM (SELECT COLUMNS(*)::VARCHAR FROM tb_vendas WHERE dt_venda IS NOT NULL)
    UNPIVOT INCLUDE NULLS (valor_bruto FOR campo IN (
        apresentacao_combo, des_ciclo, des_midia_canal, flg_pedidos_cd, flg_pedidos_pickup,
        vlr_receita_faturada, vlr_venda_pago, vlr_venda_desconto
    ))
)
SELECT campo, valor_bruto, CASE campo
       WHEN 'apresentacao_combo' THEN upper(aparado)
       WHEN 'des_ciclo' THEN if(aparado = 'SEM INFO', 'REGULAR', aparado)
       WHEN 'des_midia_canal' THEN if(lower(aparado) = 'salesfoce', 'salesforce', lower(aparado))
       ELSE ifnull(valor_bruto, '0') END AS valor_tratado,
       count(*) AS linhas
FROM cells
WHERE valor_tratado IS DISTINCT FROM valor_bruto
GROUP BY 1, 2, 3
