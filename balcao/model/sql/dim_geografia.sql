-- uses: keyed_sales
SELECT DISTINCT ON (id_geografia) id_geografia, regiao, uf AS estado, des_cidade AS cidade
FROM keyed_sales
GROUP BY 1, 2, 3, 4
ORDER BY count(*) DESC, 2, 3, 4
