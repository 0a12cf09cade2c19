-- uses: valid_sales
SELECT grouping(ano_mes, canal, marca, regiao)::INT AS nivel, ano_mes, canal, marca, regiao,
       sum(vlr_venda_pago) AS faturamento, count(*) AS itens, count(DISTINCT cod_pedido) AS pedidos,
       count(DISTINCT cpf_hash) AS clientes, {ratio: faturamento / pedidos} AS ticket_medio
FROM (
    SELECT *, strftime(dt_venda, '%Y-%m') AS ano_mes, des_canal_venda_final AS canal, marca_ind AS marca
    FROM valid_sales
)
GROUP BY CUBE (ano_mes, canal, marca, regiao)
HAVING count(*) > 0
