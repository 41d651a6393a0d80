SELECT DISTINCT invoice_no, stock_code
FROM ${enriched_lines}
WHERE indicador_cancelacion = 0 AND cantidad > 0 AND stock_code IS NOT NULL
