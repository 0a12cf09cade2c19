-- The outer join gives an empty table one placeholder row, so that its columns are still listed.
WITH cells AS (
    SELECT existe, coluna, celula.valor, celula.tipo = 'VARCHAR' AS texto,
           regexp_replace(celula.valor, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS aparado
    FROM (
        UNPIVOT (
            SELECT existe, struct_pack(valor := COLUMNS(* EXCLUDE (existe, range))::VARCHAR,
                                       tipo := typeof(COLUMNS(* EXCLUDE (existe, range))))
            FROM range(1) LEFT JOIN (SELECT true AS existe, * FROM tb_vendas) ON true
        )
        ON COLUMNS(* EXCLUDE (existe)) INTO NAME coluna VALUE celula
    )
)
SELECT coluna, count(existe) AS linhas, linhas - count(valor) AS nulos, count(DISTINCT valor) AS distintos,
       if(texto, count(*) FILTER (aparado = ''), NULL) AS em_branco,
       if(texto, count(*) FILTER (aparado NOT IN ('', valor)), NULL) AS com_espacos,
       if(texto, max(length(valor))::INT, NULL) AS maior_tamanho
FROM cells
GROUP BY coluna, texto
