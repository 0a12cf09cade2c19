-- uses: anonymised_trusted, anonymised_recent_sales
SELECT * FROM {rerun: refreshed_footprint with trusted_vendas=anonymised_trusted, recent_sales=anonymised_recent_sales}
