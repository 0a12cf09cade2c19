-- uses: mart_vendas_diarias, mart_vendas_mensais, mart_vendas_cliente, mart_vendas_produto, mart_vendas_cupom
WITH grains(tabela, "key", declared) AS (
    SELECT 'mart_vendas_diarias', [dt_venda::VARCHAR, canal_semantico, marca, categoria, regiao, estado],
           [dt_venda::VARCHAR, cod_ciclo, canal_semantico, marca, categoria, regiao] FROM mart_vendas_diarias
    UNION ALL SELECT 'mart_vendas_mensais', [ano_mes, marca], [ano_mes, marca] FROM mart_vendas_mensais
    UNION ALL SELECT 'mart_vendas_cliente', [cpf_hash], [cpf_hash] FROM mart_vendas_cliente
    UNION ALL SELECT 'mart_vendas_produto',
           [cod_material, cod_material_pai, marca, categoria, cod_ciclo, des_ciclo, ano_mes, apresentacao_combo],
           [cod_material, cod_ciclo, apresentacao_combo] FROM mart_vendas_produto
    UNION ALL SELECT 'mart_vendas_cupom', [ano_mes, des_cupom, canal_semantico, marca],
           [des_cupom, canal_semantico, marca, ano_mes] FROM mart_vendas_cupom
),
groups AS (
    SELECT tabela, grao, chave, count(*) AS n FROM grains UNPIVOT (chave FOR grao IN ("key", declared)) GROUP BY ALL
),
expected AS (
    SELECT 'mart_vendas_' || nome AS tabela, unnest(['key', 'declared']) AS grao
    FROM unnest(['diarias', 'mensais', 'cliente', 'produto', 'cupom']) AS t(nome)
)
SELECT tabela, grao, ifnull(sum(n), 0)::BIGINT AS linhas, count(n) AS chaves,
       count(*) FILTER (n > 1) AS chaves_repetidas, count(*) FILTER (list_count(chave) < len(chave)) AS chaves_nulas,
       ifnull(max(n), 0) AS maior_grupo, chaves_repetidas = 0 AS confere
FROM expected LEFT JOIN groups USING (tabela, grao)
GROUP BY tabela, grao
