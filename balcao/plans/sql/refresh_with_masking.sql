-- uses: masked_trusted, masked_recent_sales
SELECT * FROM {rerun: refreshed_free_text with trusted_vendas=masked_trusted, recent_sales=masked_recent_sales}
