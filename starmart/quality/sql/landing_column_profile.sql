WITH frequencies AS (
    SELECT column_name, value, count(*) AS frequency
    FROM invoice_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        invoiceno, stockcode, description, quantity, invoicedate, unitprice, customerid, country))
    GROUP BY ALL
), names AS (
    SELECT unnest(['invoiceno', 'stockcode', 'description', 'quantity',
                   'invoicedate', 'unitprice', 'customerid', 'country']) AS column_name
)
SELECT column_name,
       CAST(coalesce(sum(frequency), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(frequency) FILTER (value IS NULL), 0) AS BIGINT) AS null_count,
       CAST(coalesce(sum(frequency) FILTER (regexp_full_match(value, '[\s\v]*')), 0) AS BIGINT) AS blank_count,
       count(value) AS distinct_values,
       CAST(max(length(value)) AS INTEGER) AS max_length,
       first(value ORDER BY frequency DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(frequency) FILTER (value IS NOT NULL) AS top_count
FROM names
LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
