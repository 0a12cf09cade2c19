-- uses: dim_produto
SELECT d.*, nome_produto, vlr_preco_lista,
       CASE WHEN c.cod_material IS NULL THEN 'unlisted'
            WHEN c.cod_material_pai IS NOT DISTINCT FROM d.cod_material_pai
                 AND c.marca IS NOT DISTINCT FROM d.marca
                 AND c.categoria IS NOT DISTINCT FROM d.categoria THEN 'current'
            ELSE 'reclassified' END AS situacao
FROM dim_produto d LEFT JOIN cadastro_produto c ON c.cod_material = d.cod_material
