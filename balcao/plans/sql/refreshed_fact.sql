-- uses: merge_fato_vendas
SELECT * EXCLUDE (acao) FROM merge_fato_vendas
