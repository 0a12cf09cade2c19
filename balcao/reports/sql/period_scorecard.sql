-- uses: star_join, dim_tempo
WITH periods AS (SELECT DISTINCT periodo FROM (UNPIVOT dim_tempo ON COLUMNS('^flg_') INTO NAME periodo VALUE v)),
items AS (
    UNPIVOT star_join ON COLUMNS('^flg_(ontem|hoje|ly_.*|.*_atual|ultimo_mes)$') INTO NAME periodo VALUE marcado
)
SELECT *, {ratio: faturamento / pedidos_validos} AS ticket_medio
FROM (
    SELECT periodo, canal_agrupado, ifnull(sum(receita_liquida), 0) AS faturamento,
           count(DISTINCT cod_pedido) AS pedidos, count(DISTINCT cpf_hash) AS clientes,
           count(DISTINCT cod_pedido) FILTER (flg_valido = 1) AS pedidos_validos,
           count(DISTINCT cod_pedido) FILTER (flg_cancelado = 1) AS pedidos_cancelados
    FROM (SELECT periodo, unnest(['Site', 'App', 'Marketplace', 'Outros']) AS canal_agrupado FROM periods)
    LEFT JOIN (FROM items WHERE marcado = 1) USING (periodo, canal_agrupado)
    GROUP BY 1, 2
)
