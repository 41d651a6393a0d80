WITH cells AS (
    SELECT line_pos, invoiceno, invoice_date IS NULL AS row_dropped,
           unnest(['invoicedate', 'quantity', 'unitprice', 'customerid']) AS column_name,
           unnest([invoicedate, quantity, unitprice, customerid]) AS raw_value,
           unnest([invoice_date IS NULL, cantidad IS NULL, precio_unitario IS NULL, customer_id IS NULL]) AS is_lost
    FROM ${converted_lines}
)
SELECT line_pos, column_name, invoiceno, raw_value,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'invalid' END AS reason,
       row_dropped
FROM cells
WHERE is_lost AND (raw_value IS NOT NULL OR column_name = 'invoicedate')
