-- uses: refreshed_trusted, refreshed_fact
SELECT * FROM {rerun: free_text_values with trusted_vendas=refreshed_trusted, fato_vendas=refreshed_fact}
