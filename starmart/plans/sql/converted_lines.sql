-- Every raw line, dated or not, with its typed values beside the text.
WITH patterns AS (
    SELECT *,
           regexp_extract(
               invoicedate,
               '^[\s\v]*(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d)(?:[ T]((?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?))?[\s\v]*$',
               ['day', 'clock']) AS written
    FROM invoice_lines
), days AS (
    SELECT *, CAST(try_strptime(written.day, ['%m/%d/%Y', '%Y-%m-%d']) AS DATE) AS written_day FROM patterns
)
SELECT * EXCLUDE (written, written_day),
       TRY_CAST(regexp_extract(quantity, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
                AS DECIMAL(12, 3)) AS cantidad,
       CASE WHEN year(written_day) >= 1
            THEN written_day + CAST(coalesce(nullif(written.clock, ''), '0:00') AS TIME) END AS invoice_date,
       TRY_CAST(regexp_extract(unitprice, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
                AS DECIMAL(14, 4)) AS precio_unitario,
       TRY_CAST(regexp_extract(customerid, '^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\s\v]*$', 1)
                AS DECIMAL(38, 10)) AS customer_id
FROM days
