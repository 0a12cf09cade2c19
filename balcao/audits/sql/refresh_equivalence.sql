-- uses: refreshed_trusted, refreshed_fact, replace_daily_window, refresh_day
WITH facts AS (
    SELECT *, true AS guardada FROM refreshed_fact
    UNION ALL BY NAME SELECT *, false AS guardada FROM {rerun: fato_vendas with trusted_vendas=refreshed_trusted}
),
marts AS (
    SELECT *, true AS guardada FROM replace_daily_window
    UNION ALL BY NAME SELECT *, false AS guardada
    FROM {rerun: mart_vendas_diarias with trusted_vendas=refreshed_trusted, run_day=refresh_day}
),
lines AS (
    SELECT 'fato_vendas' AS tabela, cod_pedido, cod_material, guardada, receita_liquida AS receita,
           quantidade_pedidos AS marcas, row(*COLUMNS(* EXCLUDE (guardada, quantidade_pedidos)))::VARCHAR AS linha
    FROM facts
    UNION ALL BY NAME
    SELECT 'mart_vendas_diarias' AS tabela, dt_venda, canal_semantico, marca, categoria, regiao, estado, guardada,
           faturamento AS receita, 0 AS marcas, row(*COLUMNS(* EXCLUDE (guardada)))::VARCHAR AS linha
    FROM marts
)
SELECT tabela, cod_pedido, cod_material, dt_venda, canal_semantico, marca, categoria, regiao, estado,
       CASE WHEN NOT bool_or(guardada) THEN 'missing'
            WHEN bool_and(guardada) THEN 'surplus'
            WHEN list_sort(list(linha) FILTER (guardada)) != list_sort(list(linha) FILTER (NOT guardada)) THEN 'values'
            WHEN sum(marcas) FILTER (guardada) != sum(marcas) FILTER (NOT guardada) THEN 'marker' END AS motivo,
       sum(if(guardada, receita, 0)) AS receita_tabela, sum(if(guardada, 0, receita)) AS receita_reconstruida
FROM lines
GROUP BY ALL
HAVING motivo IS NOT NULL
