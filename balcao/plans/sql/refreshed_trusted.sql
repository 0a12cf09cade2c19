-- uses: merge_trusted
SELECT * EXCLUDE (acao) FROM merge_trusted
