-- uses: star_join
WITH totals AS (
    SELECT dt_venda, ano, mes, nome_mes, dia_semana, trimestre, ano_mes, ano_semana, des_ciclo, cod_ciclo,
           flg_ontem, flg_hoje, flg_ly_hoje, flg_ly_ontem, flg_mes_atual, flg_ultimo_mes, flg_ly_mes,
           flg_ano_atual, flg_ly_ano, canal_semantico, canal_agrupado, marca, categoria, regiao, estado,
           sum(receita_liquida) AS faturamento, sum(receita_bruta) AS receita_bruta,
           sum(desconto) AS desconto_total, count(DISTINCT cod_pedido) AS pedidos,
           count(DISTINCT cpf_hash) AS clientes_distintos, count(*) AS itens_vendidos,
           count(DISTINCT cod_pedido) FILTER (flg_cancelado = 1) AS pedidos_cancelados,
           count(DISTINCT cod_pedido) FILTER (flg_valido = 1) AS validos
    FROM star_join
    GROUP BY ALL
)
SELECT * EXCLUDE (validos),
       {ratio: faturamento / validos} AS ticket_medio,
       {percent: desconto_total / receita_bruta} AS desconto_medio_pct,
       {percent: pedidos_cancelados / pedidos} AS taxa_cancelamento_pct
FROM totals
