-- uses: cleaned_deliveries
SELECT DISTINCT * EXCLUDE (entrega) FROM cleaned_deliveries WHERE entrega = 'feed'
