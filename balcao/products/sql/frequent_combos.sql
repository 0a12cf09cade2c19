-- uses: basket_members
WITH ones AS (
    SELECT *, [sku] AS codigos FROM basket_members
    QUALIFY count(*) OVER (PARTITION BY sku) >= greatest(5, cestas / 1000)
),
twos AS {rerun: larger_frequent_sets with frequent_sets=ones},
threes AS {rerun: larger_frequent_sets with frequent_sets=twos},
fours AS {rerun: larger_frequent_sets with frequent_sets=threes}
SELECT array_to_string(codigos, ',') AS skus, len(codigos)::INT AS tamanho, count(*) AS pedidos,
       count(*) / cestas AS suporte, sum(combo)::BIGINT AS pedidos_combo
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY codigos, cestas
