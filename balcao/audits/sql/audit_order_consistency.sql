SELECT cod_pedido, count(*) AS linhas, count(DISTINCT [dt_venda]) AS datas,
       count(DISTINCT [cpf_hash]) AS clientes, count(DISTINCT [des_canal_venda_final]) AS canais,
       count(DISTINCT [uf, des_cidade]) AS locais
FROM tb_vendas
WHERE cod_pedido IS NOT NULL
GROUP BY cod_pedido
HAVING greatest(datas, clientes, canais, locais) > 1
