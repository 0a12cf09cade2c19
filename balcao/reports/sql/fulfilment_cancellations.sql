-- uses: keyed_sales
WITH orders AS (
    SELECT strftime(min(dt_venda), '%Y-%m') AS ano_mes,
           if(bool_or(flg_pedidos_pickup = 1), 'pickup', if(bool_or(flg_pedidos_cd = 1), 'cd', 'other')) AS modo,
           min(flg_cancelado) AS todos, max(flg_cancelado) AS algum, sum(flg_cancelado * vlr_venda_pago) AS valor
    FROM keyed_sales WHERE cod_pedido IS NOT NULL GROUP BY cod_pedido
)
SELECT ano_mes, modo AS modalidade, count(*) AS pedidos, sum(todos)::BIGINT AS cancelados_total,
       sum(algum - todos)::BIGINT AS cancelados_parcial, sum(valor) AS valor_cancelado,
       {percent: sum(algum) / count(*)} AS taxa_cancelamento_pct
FROM orders
GROUP BY 1, 2
