-- Per channel key, the channel, source and medium found on most rows.
-- uses: keyed_sales
SELECT DISTINCT ON (id_canal) id_canal, des_canal_venda_final, fonte_de_trafego_nivel_1, des_midia_canal
FROM keyed_sales
GROUP BY 1, 2, 3, 4
ORDER BY count(*) DESC, 2, 3, 4
