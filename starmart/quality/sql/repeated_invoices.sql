WITH invoices AS (
    SELECT invoice_no, min(invoice_date) AS issued, min(nullif(customer_id, 0)) AS buyer, count(*) AS line_count,
           CAST(round(sum(valor_bruto), 2) AS DOUBLE) AS amount,
           list_sort(list((customer_id, indicador_cancelacion, stock_code, cantidad, precio_unitario))) AS content
    FROM ${enriched_lines}
    GROUP BY invoice_no
)
SELECT invoice_no,
       first_value(invoice_no) OVER alike AS repeats,
       buyer AS customer_id,
       date_diff('second', first_value(issued) OVER alike, issued) AS seconds_after,
       line_count,
       amount
FROM invoices
WHERE buyer IS NOT NULL
WINDOW alike AS (PARTITION BY content ORDER BY issued, invoice_no)
QUALIFY invoice_no <> repeats
