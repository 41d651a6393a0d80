-- Every fact with its source position and all the columns of its four members.
SELECT line_pos, row_number() OVER (ORDER BY line_pos) AS venta_key, invoice_no,
       cantidad, precio_unitario, valor_bruto, indicador_cancelacion,
       dates.*, times.*, products.*, customers.*
FROM ${enriched_lines} AS lines
JOIN ${dim_date} AS dates ON lines.fecha = dates.fecha
JOIN ${dim_time} AS times ON lines.hora = times.hora AND lines.minuto = times.minuto
LEFT JOIN ${dim_product} AS products ON lines.stock_code = products.stock_code
JOIN ${dim_customer} AS customers ON lines.customer_id = customers.customer_id
