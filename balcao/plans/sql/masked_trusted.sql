-- Each run of digits is first put between two control characters, since this dialect cannot look around a match.
-- uses: trusted_vendas
SELECT * EXCLUDE (des_cupom, des_midia_canal),
       translate(
           regexp_replace(
               regexp_replace(COLUMNS('^des_(cupom|midia_canal)$'), '([0-9]+)', chr(2) || '\1' || chr(3), 'g'),
               '\x02([0-9]{3}(\x03[.-]\x02)?){3}[0-9]{2}\x03', '[cpf]', 'g'),
           chr(2) || chr(3), '') AS "\0"
FROM trusted_vendas
