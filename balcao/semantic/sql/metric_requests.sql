-- uses: star_join
WITH requests AS (
    SELECT *, ['ano_mes', 'des_ciclo', 'canal_semantico', 'canal_agrupado', 'marca', 'categoria', 'regiao',
               'estado'] AS campos,
           ifnull(metrica IN ('faturamento', 'receita_bruta', 'desconto_total', 'pedidos', 'clientes_distintos',
                              'itens_vendidos', 'pedidos_cancelados', 'ticket_medio', 'desconto_medio_pct',
                              'taxa_cancelamento_pct'), false)
           AND ifnull(periodo IN ('flg_ontem', 'flg_hoje', 'flg_ly_hoje', 'flg_ly_ontem', 'flg_mes_atual',
                                  'flg_ultimo_mes', 'flg_ly_mes', 'flg_ano_atual', 'flg_ly_ano'), true)
           AND ifnull(list_contains(campos, agrupar_por), true)
           AND ifnull(list_contains(campos, filtro_campo), true) AS aceita
    FROM consultas_metrica
),
items AS (
    SELECT *,
           MAP {'ano_mes': ano_mes, 'des_ciclo': des_ciclo, 'canal_semantico': canal_semantico,
                'canal_agrupado': canal_agrupado, 'marca': marca, 'categoria': categoria, 'regiao': regiao,
                'estado': estado} AS campo,
           MAP {'flg_ontem': flg_ontem, 'flg_hoje': flg_hoje, 'flg_ly_hoje': flg_ly_hoje,
                'flg_ly_ontem': flg_ly_ontem, 'flg_mes_atual': flg_mes_atual, 'flg_ultimo_mes': flg_ultimo_mes,
                'flg_ly_mes': flg_ly_mes, 'flg_ano_atual': flg_ano_atual, 'flg_ly_ano': flg_ly_ano} AS marcado
    FROM star_join
),
answers AS (
    SELECT id_consulta, campo[agrupar_por] AS grupo, CASE metrica
           WHEN 'faturamento' THEN sum(receita_liquida)::DOUBLE
           WHEN 'receita_bruta' THEN sum(receita_bruta)
           WHEN 'desconto_total' THEN sum(desconto)
           WHEN 'pedidos' THEN count(DISTINCT cod_pedido)
           WHEN 'clientes_distintos' THEN count(DISTINCT cpf_hash)
           WHEN 'itens_vendidos' THEN count(*)
           WHEN 'pedidos_cancelados' THEN count(DISTINCT cod_pedido) FILTER (flg_cancelado = 1)
           WHEN 'ticket_medio'
               THEN {ratio: sum(receita_liquida) / count(DISTINCT cod_pedido) FILTER (flg_valido = 1)}
           WHEN 'desconto_medio_pct' THEN {percent: sum(desconto) / sum(receita_bruta)}
           ELSE {percent: count(DISTINCT cod_pedido) FILTER (flg_cancelado = 1) / count(DISTINCT cod_pedido)}
           END AS valor
    FROM requests JOIN items
      ON (periodo IS NULL OR marcado[periodo] = 1)
     AND (filtro_campo IS NULL OR campo[filtro_campo] IS NOT DISTINCT FROM filtro_valor)
    WHERE aceita
    GROUP BY id_consulta, metrica, grupo
)
SELECT r.id_consulta, grupo,
       CASE WHEN NOT aceita THEN 'refused' WHEN a.id_consulta IS NULL THEN 'empty' ELSE 'ok' END AS situacao,
       valor
FROM requests r LEFT JOIN answers a ON a.id_consulta = r.id_consulta
