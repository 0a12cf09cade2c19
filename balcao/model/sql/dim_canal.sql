-- uses: labelled_channels
SELECT id_canal, des_canal_venda_final, canal_agrupado, fonte_de_trafego_nivel_1,
       ifnull(des_midia_canal, 'nao_identificado') AS des_midia_canal, canal_semantico
FROM labelled_channels
