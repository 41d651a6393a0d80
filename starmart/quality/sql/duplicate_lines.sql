SELECT min(line_pos) AS first_pos, max(line_pos) AS last_pos, invoice_no, stock_code, count(*) AS copies,
       CAST(sum(valor_bruto) - min(valor_bruto) AS DOUBLE) AS surplus_amount
FROM ${enriched_lines}
GROUP BY invoice_no, stock_code, descripcion, cantidad, invoice_date, precio_unitario, customer_id, country
HAVING count(*) > 1
