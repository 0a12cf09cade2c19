SELECT DISTINCT id_custo, strftime(dt_custo, '%Y-%m') AS ano_mes, des_canal_venda_final, fonte_de_trafego_nivel_1,
       lower(regexp_replace(des_midia_canal, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS des_midia_canal,
       dt_custo, cod_campanha, vlr_investimento
FROM custo_midia
WHERE dt_custo IS NOT NULL
