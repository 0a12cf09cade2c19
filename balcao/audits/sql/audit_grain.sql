-- uses: trusted_vendas
SELECT cod_pedido, cod_material,
       CASE WHEN cod_pedido IS NULL OR cod_material IS NULL THEN 'null_key'
            WHEN count(*) = 1 THEN 'repeated' ELSE 'conflicting' END AS problema,
       sum(copias)::BIGINT AS linhas, count(*) AS variantes, sum(copias * flg_valido * vlr_venda_pago) AS receita,
       sum((copias - 1) * flg_valido * vlr_venda_pago) AS receita_repetida
FROM (SELECT *, count(*) AS copias FROM trusted_vendas GROUP BY ALL)
GROUP BY 1, 2
HAVING linhas > 1 OR problema = 'null_key'
