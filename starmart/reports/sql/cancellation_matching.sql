WITH lines AS ${enriched_lines},
purchases AS (SELECT * FROM lines WHERE indicador_cancelacion = 0 AND cantidad > 0 AND customer_id <> 0)
SELECT lines.line_pos, lines.invoice_no, lines.customer_id, lines.stock_code,
       purchases.line_pos AS sale_pos,
       purchases.invoice_no AS sale_invoice_no,
       date_diff('second', purchases.invoice_date, lines.invoice_date) AS seconds_after
FROM lines
LEFT JOIN purchases ON purchases.customer_id = lines.customer_id
                   AND purchases.stock_code = lines.stock_code
                   AND purchases.invoice_date <= lines.invoice_date
WHERE lines.indicador_cancelacion = 1
QUALIFY row_number() OVER (PARTITION BY lines.line_pos
    ORDER BY purchases.invoice_date DESC, purchases.line_pos DESC) = 1
