-- uses: keyed_sales
SELECT DISTINCT ON (id_produto)
       id_produto, cod_material, cod_material_pai, marca_ind AS marca, categoria_final_nivel1 AS categoria
FROM keyed_sales
WHERE id_produto IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
ORDER BY count(*) DESC, 2, 3, 4, 5
