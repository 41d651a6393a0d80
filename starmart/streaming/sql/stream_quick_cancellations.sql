WITH lines AS ${enriched_lines}
SELECT line_pos, invoice_no, customer_id, stock_code, invoice_date, valor_bruto
FROM lines AS cancelled
WHERE indicador_cancelacion = 1 AND customer_id <> 0 AND EXISTS (
    SELECT 1 FROM lines AS bought
    WHERE bought.indicador_cancelacion = 0 AND bought.cantidad > 0
      AND bought.customer_id = cancelled.customer_id AND bought.stock_code = cancelled.stock_code
      AND bought.invoice_date BETWEEN cancelled.invoice_date - INTERVAL 24 HOUR AND cancelled.invoice_date
)
