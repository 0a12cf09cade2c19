-- uses: masked_trusted
SELECT * FROM {rerun: free_text_values with trusted_vendas=masked_trusted}
