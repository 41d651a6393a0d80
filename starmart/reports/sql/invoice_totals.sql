SELECT invoice_no,
       arg_min(invoice_date, line_pos) AS invoice_date,
       arg_min(customer_id, line_pos) AS customer_id,
       arg_min(indicador_cancelacion, line_pos) AS indicador_cancelacion,
       count(*) AS line_count,
       count(DISTINCT stock_code) AS products,
       CAST(sum(cantidad) AS DOUBLE) AS units,
       CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount
FROM ${enriched_lines}
GROUP BY invoice_no
