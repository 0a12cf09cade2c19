-- uses: keyed_sales
WITH RECURSIVE known AS (FROM keyed_sales WHERE cod_material IS NOT NULL),
ties AS (SELECT DISTINCT cod_material, cod_material_pai FROM known),
links AS (SELECT a.cod_material AS de, b.cod_material AS para FROM ties a JOIN ties b USING (cod_material_pai)),
reach(origem, cod_material) AS (
    SELECT DISTINCT cod_material, cod_material FROM ties
    UNION SELECT origem, para FROM reach JOIN links ON de = cod_material AND origem < para
),
named AS (SELECT cod_material, min(origem) AS familia FROM reach GROUP BY cod_material)
SELECT cod_material, familia, skus, pais, receita_familia
FROM named
JOIN (
    SELECT familia, count(DISTINCT cod_material) AS skus, count(DISTINCT cod_material_pai) AS pais,
           sum(receita_liquida) AS receita_familia
    FROM known JOIN named USING (cod_material) GROUP BY 1
) USING (familia)
