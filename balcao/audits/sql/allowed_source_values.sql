-- The values that the business recognises in columns that come from the source.
SELECT * FROM (VALUES
    ('apresentacao_combo', ['INDIVIDUAL', 'COMBO']),
    ('des_ciclo', ['REGULAR', 'NAMORADOS', 'MAES', 'NATAL', 'PAIS']),
    ('des_canal_venda_final', ['Site', 'App', 'Mktp Out', 'Mktp In', 'Mktp GB']),
    ('fonte_de_trafego_nivel_1', ['1. Pagos', '2. Não Pagos', '3. CRM', '4. Brand Awareness', '5. Outros']),
    ('regiao', ['SUDESTE', 'SUL', 'NORDESTE', 'CENTRO OESTE', 'NORTE'])
) AS dictionary(campo, permitidos)
