-- uses: trusted_vendas, allowed_source_values
SELECT campo, valor, count(*) AS linhas, min(dt_venda) AS primeira_data, max(dt_venda) AS ultima_data
FROM trusted_vendas
UNPIVOT INCLUDE NULLS (
    valor FOR campo IN (apresentacao_combo, des_ciclo, des_canal_venda_final, fonte_de_trafego_nivel_1, regiao)
)
JOIN allowed_source_values USING (campo)
WHERE valor IS NULL OR NOT list_contains(permitidos, valor)
GROUP BY 1, 2
