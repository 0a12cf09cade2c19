-- uses: recent_sales
SELECT * FROM {rerun: anonymised_trusted with trusted_vendas=recent_sales}
