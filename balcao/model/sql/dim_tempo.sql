-- uses: trusted_vendas, run_day
WITH days AS (
    SELECT hoje, DATE '2022-01-01' + unnest(range(hoje + 366 - DATE '2022-01-01'))::INT AS d FROM run_day
)
SELECT strftime(d, '%Y%m%d')::INT AS id_tempo, d AS dt_venda,
       year(d)::INT AS ano, month(d)::INT AS mes, quarter(d)::INT AS trimestre, day(d)::INT AS dia,
       strftime(d, '%Y-%m') AS ano_mes, printf('%d-W%02d', isoyear(d), week(d)) AS ano_semana,
       -- Portuguese month names from January, and weekday names from Sunday.
       ['Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho', 'Julho', 'Agosto', 'Setembro', 'Outubro',
        'Novembro', 'Dezembro'][month(d)] AS nome_mes,
       ['Domingo', 'Segunda', 'Terça', 'Quarta', 'Quinta', 'Sexta', 'Sábado'][dayofweek(d) + 1] AS dia_semana,
       (SELECT ifnull(max(cod_ciclo), 'tbd') FROM trusted_vendas t WHERE t.dt_venda = d) AS cod_ciclo,
       (SELECT ifnull(max(des_ciclo), 'REGULAR') FROM trusted_vendas t WHERE t.dt_venda = d) AS des_ciclo,
       (hoje - d = 1)::INT AS flg_ontem,
       (hoje - d = 0)::INT AS flg_hoje,
       (d = hoje - INTERVAL 1 YEAR)::INT AS flg_ly_hoje,
       (d = hoje - 1 - INTERVAL 1 YEAR)::INT AS flg_ly_ontem,
       (date_diff('month', d, hoje) = 0)::INT AS flg_mes_atual,
       (date_diff('month', d, hoje) = 1)::INT AS flg_ultimo_mes,
       (date_diff('month', d, hoje) = 12)::INT AS flg_ly_mes,
       (date_diff('year', d, hoje) = 0)::INT AS flg_ano_atual,
       (date_diff('year', d, hoje) = 1)::INT AS flg_ly_ano
FROM days
