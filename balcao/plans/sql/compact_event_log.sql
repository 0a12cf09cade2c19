-- For dates small enough that each delivery writes one file for them, and that they fit one file afterwards.
-- uses: stream_trusted_append
SELECT dt_venda, count(*) AS linhas, count(DISTINCT id_evento) AS eventos, count(DISTINCT dt_carga) AS entregas,
       sum(vlr_venda_pago) AS valor_pago, entregas AS arquivos_antes, 1::BIGINT AS arquivos_depois
FROM stream_trusted_append
GROUP BY dt_venda
