SELECT (SELECT count(*) FROM invoice_lines) AS rows_read,
       (SELECT count(*) FROM invoice_lines) - count(*) AS rows_dropped,
       count(*) AS rows_staged,
       min(invoice_date) AS first_invoice_date,
       max(invoice_date) AS last_invoice_date,
       count(*) FILTER (starts_with(invoice_no, 'C')) AS cancelled_lines,
       count(*) FILTER (TRY_CAST(customer_id AS BIGINT) IS NULL) AS ids_filled
FROM ${staged_lines}
