-- uses: commonest_channels
SELECT *,
       CASE WHEN starts_with(des_canal_venda_final, 'Mktp') THEN 'Marketplace'
            WHEN des_canal_venda_final IN ('Site', 'App') THEN des_canal_venda_final
            ELSE 'Outros' END AS canal_agrupado,
       -- The traffic labels of each source.
       canal_agrupado || ' - ' || CASE fonte_de_trafego_nivel_1
           WHEN '1. Pagos' THEN if(contains(des_midia_canal, 'google'), 'Google Pago',
                                   if(contains(des_midia_canal, 'facebook'), 'Facebook Pago', 'Outros Pago'))
           WHEN '2. Não Pagos' THEN if(contains(des_midia_canal, 'google'), 'Google Orgânico', 'Orgânico')
           WHEN '3. CRM' THEN 'CRM'
           WHEN '4. Brand Awareness' THEN 'Brand Awareness'
           ELSE if(des_midia_canal IN ('perplexity', 'chatgpt'), 'IA', 'Outros') END AS canal_semantico
FROM commonest_channels
