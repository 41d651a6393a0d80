SELECT line_pos, invoiceno AS invoice_no, stockcode AS stock_code, description AS descripcion,
       cantidad, invoice_date, precio_unitario, customer_id, country
FROM ${converted_lines}
WHERE invoice_date IS NOT NULL
