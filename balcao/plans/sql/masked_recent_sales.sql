-- uses: recent_sales
SELECT * FROM {rerun: masked_trusted with trusted_vendas=recent_sales}
